"""Compare the generic operators with brute-force results on inputs that trigger their skew handling."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest

from obsync.functions.geo import EARTH_RADIUS_M
from obsync.operators.bloom import mark_absent, build_bloom_filter
from obsync.operators.chains import traverse_chains
from obsync.operators.components import connected_components
from obsync.operators.history import build_version_history
from obsync.operators.keyed import full_join
from obsync.operators.medians import with_median_and_mad
from obsync.operators.portions import assign_chunks
from obsync.operators.series import day_coverage, find_gaps, merge_spells
from obsync.operators.skew import skew_full_join
from obsync.operators.spatial import nearest_within, with_site
from obsync.sinks.scratch import materialise
from tests.support import collect_sorted_rows


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialise(
        spark.createDataFrame(list(rows), schema).coalesce(2)
    )


def expected_components(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for member, group in pairs:
        members[group].add(member)
    return set(map(frozenset, members.values()))


def test_skew_join_matches_full_join_for_file_backed_and_checkpointed_inputs(
    table, dice
):
    counts_by_key = {
        "both": (40, 25),
        "left": (30, 0),
        "right": (0, 30),
        "lopsided": (30, 1),
        None: (7, 9),
        "cold": (1, 2),
    }

    def make_join_input(side_index: int, value_col: str):
        rows = [
            (key, dice.choice([1, 2, None]))
            for key, counts in counts_by_key.items()
            for _ in range(counts[side_index])
        ]
        return table(rows, f"key string, {value_col} int")

    left_df = make_join_input(0, "a")
    right_df = make_join_input(1, "b")
    expected = collect_sorted_rows(full_join(left_df, right_df, ["key"]))
    assert (
        collect_sorted_rows(skew_full_join(left_df, right_df, ["key"], block_rows=2))
        == expected
    )
    assert (
        collect_sorted_rows(
            skew_full_join(
                left_df.checkpoint(), right_df.checkpoint(), ["key"], block_rows=2
            )
        )
        == expected
    )


def test_medians_are_exact_in_groups_too_large_for_one_task(table, dice):
    groups = {
        "odd": [dice.gauss(0, 1) for _ in range(2001)],
        "even": [dice.gauss(5, 1e-6) for _ in range(1998)] + [-999.0, 6999.0],
        "ties": [float(dice.randrange(3)) for _ in range(500)],
        "constant": [2.5] * 100,
        "two halves": [0.0, 1.0] * 50,
        "extremes": [
            dice.choice([-1e300, 1e300, 1e-300, 0.0, -0.0, 1.0]) for _ in range(101)
        ],
        "small": [1.0, 2.0, 4.0, 10.0],
    }
    df = table(
        ((key, value) for key, values in groups.items() for value in values),
        "key string, value double",
    )
    grouped = with_median_and_mad(df, ["key"], "value", task_rows=10).groupBy(
        "key", "group_rows", "median", "mad"
    )
    expected = []
    for key, values in sorted(groups.items()):
        median = statistics.median(values)
        expected.append(
            (
                key,
                len(values),
                median,
                statistics.median(abs(v - median) for v in values),
                len(values),
            )
        )
    assert collect_sorted_rows(grouped.count()) == expected


def test_traverse_chains_matches_sequential_traversal(table, dice):
    successors = {
        node: dice.choice([*range(300), None, None, None, 9999]) for node in range(300)
    }
    long_chain, cyclic_chain = (
        dice.sample(range(first, first + 200), 200) for first in (1000, 2000)
    )
    successors |= (
        dict(pairwise([*long_chain, None]))
        | dict(pairwise([*cyclic_chain, cyclic_chain[90]]))
        | {5000: 5000}
    )
    weights = {node: dice.randrange(4) for node in successors}
    start_nodes = [*successors, 9999]

    def traverse(start: int) -> tuple:
        visited, node = [], start
        while node in successors and node not in visited:
            visited.append(node)
            node = successors[node]
        outcome = (
            "complete" if node is None else "loop" if node in visited else "broken"
        )
        return (
            start,
            outcome,
            len(visited),
            sum(map(weights.get, visited)),
            visited[-1] if visited else None,
        )

    edges_df = table(
        ((node, successors[node], weights[node]) for node in successors),
        "node int, next int, weight long",
    )
    assert collect_sorted_rows(
        traverse_chains(table(zip(start_nodes), "node int"), edges_df)
    ) == sorted(map(traverse, start_nodes))


def test_connected_components_on_long_path_and_star_graphs(table):
    edges = [
        *pairwise(range(150)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2000),
    ]
    labels_df = connected_components(
        table(edges + [(b, a) for a, b in edges], "a int, b int")
    )
    assert expected_components(collect_sorted_rows(labels_df)) == {
        frozenset(range(150)),
        frozenset(range(1000, 1100)),
    }


def random_positions(
    rng: random.Random, spread: float, count: int
) -> list[tuple[float, float]]:
    """Generate random coordinates around a mid-latitude point, the antimeridian and the North Pole."""
    centres = [(50.0, -120.0, 1), (0.0, 180.0, 1), (90.0, 0.0, 180 / spread)]
    positions = [
        (lat - abs(rng.gauss(0, spread)), lon + rng.gauss(0, spread * lon_scale))
        for lat, lon, lon_scale in centres
        for _ in range(count)
    ]
    return [
        (round(lat, 5), round((lon + 180) % 360 - 180, 5)) for lat, lon in positions
    ]


def pairwise_distances(origins: list, targets: list) -> np.ndarray:
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(origins).T[:, :, None],
        np.radians(targets).T[:, None, :],
    )
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))


def test_nearest_neighbours_match_brute_force(table, dice):
    origins = sorted(
        set(random_positions(dice, 0.3, 100) + random_positions(dice, 0.01, 30))
    )
    targets = random_positions(dice, 0.1, 150) + random_positions(dice, 0.005, 100)
    targets += targets[:50]
    distances = pairwise_distances(origins, targets)
    expected = [
        (*origin, row.argmin(), row.min())
        for origin, row in zip(origins, distances)
        if row.min() <= 25_000
    ]
    nearest_df = nearest_within(
        table(origins, "latitude double, longitude double"),
        table(
            ((*position, n) for n, position in enumerate(targets)),
            "latitude double, longitude double, target int",
        ),
        radius_m=25_000,
        cell_targets=12,
    )
    assert 0 < len(expected) < len(origins)
    assert collect_sorted_rows(
        nearest_df, "latitude", "longitude", "target", "distance_m"
    ) == [pytest.approx(row) for row in expected]


def test_site_clustering_matches_brute_force(table, dice):
    positions = (
        random_positions(dice, 0.004, 80)
        + random_positions(dice, 0.0003, 80)
        + [(50.0, -120.0)] * 20
    )
    adjacency = pairwise_distances(positions, positions) <= 100
    labels = np.arange(len(positions))
    for _ in positions:
        labels = np.where(adjacency, labels, math.inf).min(axis=1)
    stations_df = table(
        ((n, *position) for n, position in enumerate(positions)),
        "n int, latitude double, longitude double",
    )
    assert expected_components(
        collect_sorted_rows(with_site(stations_df, 100), "n", "site")
    ) == expected_components(enumerate(labels))


def test_version_numbers_are_consecutive_across_minute_buckets(table, dice):
    start = datetime(2024, 3, 10, 1, 55)
    loads = [
        (
            key,
            start + timedelta(seconds=dice.randrange(900)),
            dice.choices([1, 2, None], [10, 1, 1])[0],
        )
        for key in "abc"
        for _ in range(120)
    ]
    expected = []
    for key in "abc":
        value_by_time = {
            time: value
            for k, time, value in sorted(loads, key=lambda row: (row[1], row[2] or 0))
            if k == key
        }
        versions = [
            next(group)
            for _, group in groupby(value_by_time.items(), key=lambda load: load[1])
        ]
        for version, ((time, value), (end, _)) in enumerate(
            pairwise([*versions, (None, None)]), start=1
        ):
            expected.append((key, version, value, time, end))
    history_df = build_version_history(
        table(loads, "key string, loaded_at timestamp_ntz, value int"),
        ["key"],
        ["value"],
    )
    assert collect_sorted_rows(history_df) == expected


def test_gaps_and_coverage_at_any_density_and_before_1970(table, dice):
    start = date(1969, 6, 1)
    one_day = timedelta(days=1)
    series = {
        density: [start + n * one_day for n in range(400) if dice.random() < density]
        for density in (0.01, 0.5, 0.95, 1.0)
    }
    rows_with_duplicates = [
        (density, obs_day)
        for density, days in series.items()
        for obs_day in [*days, *days[:5], None]
    ]
    df = table(rows_with_duplicates, "key double, obs_day date")
    assert collect_sorted_rows(day_coverage(df, ["key"])) == [
        (density, len(days), days[-1]) for density, days in series.items()
    ]
    assert collect_sorted_rows(find_gaps(df, ["key"])) == [
        (
            density,
            prev_day + one_day,
            next_day - one_day,
            (next_day - prev_day).days - 1,
        )
        for density, days in series.items()
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > one_day
    ]


def test_intervals_exactly_max_gap_apart_merge_across_dst_transition(table):
    max_gap = timedelta(hours=48)
    start = datetime(2024, 3, 9)
    times = [start, start + max_gap, start + 2 * max_gap + timedelta(microseconds=1)]
    schema = (
        "key int, first_seen timestamp_ntz, last_seen timestamp_ntz, reading_count long"
    )
    merged_df = merge_spells(
        table(((0, time, time, 1) for time in times), schema), ["key"], max_gap
    )
    assert collect_sorted_rows(merged_df) == [
        (0, times[0], times[1], 2),
        (0, times[2], times[2], 1),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    stored_count = 200_000
    bloom_df = materialise(build_bloom_filter(spark.range(stored_count), ["id"]))
    absent_df = mark_absent(
        spark.range(2 * stored_count), bloom_df, ["id"], "absent"
    ).filter("absent")
    min_id, absent_count = absent_df.selectExpr("min(id)", "count(*)").first()
    assert min_id >= stored_count and absent_count > 0.995 * stored_count
    assert bloom_df.count() * 64 < 2.5 * stored_count


def test_chunks_are_full_except_last_and_independent_of_row_order(table, dice):
    rows = [
        *(("many", n) for n in range(95)),
        *[("copies", None)] * 34,
        ("copies", 1),
        *[(None, 1), (None, 2)] * 10,
    ]
    rows += [("few", 1), ("few", 1), ("few", 2)]
    chunked_rows = collect_sorted_rows(
        assign_chunks(table(rows, "key string, value int"), "key", 10)
    )
    assert Counter(row[:2] for row in chunked_rows) == Counter(rows)
    expected_chunks = [
        (key, index // 10)
        for key, count in Counter(key for key, _ in rows).items()
        for index in range(count)
    ]
    assert Counter((key, chunk) for key, _, chunk in chunked_rows) == Counter(
        expected_chunks
    )
    dice.shuffle(rows)
    assert (
        collect_sorted_rows(
            assign_chunks(
                table(rows, "key string, value int").repartition(5), "key", 10
            )
        )
        == chunked_rows
    )
    assert {
        row[2]
        for row in collect_sorted_rows(
            assign_chunks(table(rows, "key string, value int"), "key", 95)
        )
    } == {0}
