"""Tests for audit outputs and the error bounds of approximate audits."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pytest

from obsync.audits.climate import climate_consistency_checks
from obsync.audits.keys import compact_stored_water, unknown_station_rows
from obsync.audits.loggers import approx_reading_quantiles
from obsync.audits.sizing import (
    approx_pending_adds,
    approx_station_days,
    sample_changes_for_review,
    flag_new_keys,
)
from obsync.plans import sql_terms as t
from obsync.plans.views import unified_observations, widen_all_parameters
from obsync.sources.tables import read_table
from obsync.specs import OBSERVATION_TABLES
from tests.support import (
    NAN,
    assert_same_rows,
    march,
    reading,
    record,
    collect_sorted_rows,
    run_sql,
    write_shuffled_copy,
    write_tables,
)

NON_NULL_KEY_FILTER = "station_id IS NOT NULL AND obs_day IS NOT NULL"


def query_tuples(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


@pytest.fixture(scope="module")
def many_keys_dir(tmp_path_factory) -> str:
    """Write enough distinct keys to exceed sketch capacity, so that estimates are approximate."""
    return write_tables(
        tmp_path_factory.mktemp("many_keys"),
        logger_readings=(
            reading(f"L{n}", march(day), 1.0)
            for n in range(20_000)
            for day in range(1, 8)
        ),
        stored_water=(
            record(f"L{n}", march(day)) for n in range(20_000) for day in range(3, 10)
        ),
    )


def test_climate_rows_are_split_into_checked_and_quarantined(spark, awkward_dir, out):
    climate_consistency_checks(spark, awkward_dir, out.root)
    quarantined_df = out.table("quarantine", "impossible_climate_rows").read()
    combined_df = quarantined_df.drop("failed_rules").union(
        out.table("checked", "climate_daily").read()
    )
    assert_same_rows(combined_df, read_table(spark, awkward_dir, "climate_daily"))
    assert quarantined_df.filter("size(failed_rules) = 0").isEmpty()
    assert climate_consistency_checks(spark, out.path("checked")).isEmpty()


def test_compaction_preserves_remaining_records_and_is_idempotent(
    spark, awkward_dir, out
):
    removed_df = compact_stored_water(spark, awkward_dir, out.root)
    remaining_df = read_table(spark, awkward_dir, "stored_water").join(
        removed_df, "id", "anti"
    )
    assert_same_rows(out.table("compacted", "stored_water").read(), remaining_df)
    assert compact_stored_water(spark, out.path("compacted")).isEmpty()


def test_unknown_station_rows_are_quarantined_per_table(spark, awkward_dir, out):
    counts = dict(
        collect_sorted_rows(
            unknown_station_rows(spark, awkward_dir, out.root)
            .groupBy("table_name")
            .sum("row_count")
        )
    )
    for name in OBSERVATION_TABLES:
        assert (
            out.table("quarantine", "unknown_stations", name).read().count()
            == counts[name]
        )


def test_wide_table_has_one_column_per_measure(spark, tmp_path, out):
    values = {
        "Voltage": 1.0,
        "VOLTAGE": 2.0,
        "pH.raw": NAN,
        "Obs Date": 3.0,
        "Air Temperature": 4.0,
    }
    data_dir = write_tables(
        tmp_path,
        logger_readings=[
            reading("L", march(1), v, param) for param, v in values.items()
        ],
    )
    widen_all_parameters(spark, data_dir, out.root)
    (row,) = out.table("logger_wide").read().collect()
    assert list(row.asDict().items())[3:] == [
        ("obs_date reading", 3.0),
        ("ph.raw", None),
        ("voltage", 2.0),
    ]


def test_unified_observations_are_partitioned_by_source_and_month(
    spark, small_dir, out
):
    unified_observations(spark, small_dir, out.root)
    (root,) = out.table("unified_observations").paths()
    assert {folder.parent.name for folder in Path(root).glob("*/month=2024-03-01")} == {
        f"source={s}" for s in t.FIELDS
    }


def test_approx_quantiles_are_observed_values_within_rank_error(spark, sample_dir):
    series_sql = f"""SELECT station_id, measure, list(reading ORDER BY reading) FROM {t.READINGS}
                 WHERE isfinite(reading) AND station_id IS NOT NULL AND measure IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    actual = collect_sorted_rows(approx_reading_quantiles(spark, sample_dir))
    for (*key, values), (
        *actual_key,
        count,
        min_value,
        p05,
        p50,
        p95,
        max_value,
    ) in zip(query_tuples(sample_dir, series_sql), actual, strict=True):
        assert (actual_key, count, min_value, max_value) == (
            key,
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in [(0.05, p05), (0.5, p50), (0.95, p95)]:
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir", "many_keys_dir"]
)
def test_estimates_and_new_key_flags_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    counts_sql = t.union(
        f"""SELECT '{name}', {t.month()} AS month_start, count(*) AS n, count(DISTINCT station_id) AS stations,
                   count(DISTINCT (station_id, obs_day)) AS days
            FROM {relation} WHERE {NON_NULL_KEY_FILTER} GROUP BY ROLLUP (month_start) HAVING n > 0"""
        for name, relation in t.OBSERVATIONS_BY_TABLE.items()
    )
    assert {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_station_days(spark, data_dir))
    } == {
        row[:3]: pytest.approx(row[3:], rel=0.05)
        for row in query_tuples(data_dir, counts_sql)
    }

    def get_distinct_keys(relation: str) -> set:
        return set(
            query_tuples(
                data_dir,
                f"SELECT station_id, obs_day FROM {relation} WHERE {NON_NULL_KEY_FILTER}",
            )
        )

    estimates = {
        row[0]: row[1:]
        for row in collect_sorted_rows(approx_pending_adds(spark, data_dir))
    }
    for source in t.FIELDS:
        source_keys = get_distinct_keys(t.ROWS_BY_SOURCE[source])
        stored_keys = get_distinct_keys(t.RECORDS_BY_SOURCE[source])
        assert estimates[source][:2] == pytest.approx(
            (len(source_keys), len(stored_keys)), rel=0.03
        )
        assert abs(estimates[source][2] - len(source_keys - stored_keys)) <= 0.03 * len(
            source_keys | stored_keys
        )

    reading_keys = get_distinct_keys(t.READINGS)
    stored_keys = get_distinct_keys(t.WATER_RECORDS)
    flag_rows = flag_new_keys(spark, data_dir).toArrow().to_pylist()
    flagged_keys = {
        (row["station_number"], row["obs_day"])
        for row in flag_rows
        if row["certainly_new"]
    }
    assert (
        len(flag_rows) == len(reading_keys)
        and flagged_keys <= reading_keys - stored_keys
    )
    assert len(reading_keys - stored_keys - flagged_keys) <= max(
        5, 0.02 * len(reading_keys - stored_keys)
    )


def test_estimates_ignore_duplicates_and_row_order(spark, many_keys_dir, tmp_path):
    duplicated_dir = write_shuffled_copy(
        many_keys_dir, tmp_path, repeat=["logger_readings"]
    )
    for job in (approx_station_days, approx_pending_adds):
        assert_same_rows(
            job(spark, duplicated_dir).drop("row_count"),
            job(spark, many_keys_dir).drop("row_count"),
        )


def test_sample_is_uniform_and_independent_of_row_order(spark, sample_dir, tmp_path):
    population = defaultdict(list)
    sampled_keys = defaultdict(set)
    changes_sql = f"SELECT DISTINCT * FROM {t.all_synced()} WHERE op <> 'unchanged'"
    for source, station, day, op in query_tuples(sample_dir, changes_sql):
        population[source, op].append((station, day))
    sample = collect_sorted_rows(sample_changes_for_review(spark, sample_dir))
    for source, op, station, day, population_size in sample:
        assert population_size == len(population[source, op])
        sampled_keys[source, op].add((station, day))
    assert len(sample) == sum(min(100, len(keys)) for keys in population.values())
    for stratum, keys in population.items():
        for sorted_keys in (sorted(keys), sorted(keys, key=lambda key: key[::-1])):
            positions = [
                n for n, key in enumerate(sorted_keys) if key in sampled_keys[stratum]
            ]
            assert len(positions) == min(100, len(keys))
            assert 0.37 < math.fsum(positions) / len(positions) / len(keys) < 0.63
    assert (
        collect_sorted_rows(
            sample_changes_for_review(spark, write_shuffled_copy(sample_dir, tmp_path))
        )
        == sample
    )
