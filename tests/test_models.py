"""Test the models on held-out days and on synthetic series with known ground truth."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from obsync.models import expected_sql
from obsync.models.clusters import FEATURES, cluster_climate_stations
from obsync.models.drift import detect_archived_drift, detect_sensor_drift
from obsync.models.flow import estimate_flow, estimate_missing_flow, fit_rating_curves
from obsync.models.revisions import predict_flow_revisions
from obsync.models.temperature import estimate_water_temperature
from obsync.session import map_concurrently
from tests.support import (
    LOADED_AT,
    NAN,
    assert_same_rows,
    at,
    reading,
    collect_sorted_rows,
    run_sql,
    write_shuffled_copy,
    write_tables,
)

DAYS = [date(2024, 1, 1) + timedelta(days=n) for n in range(90)]
KEY = ["station_number", "obs_day"]


def is_held_out(day: date) -> bool:
    return day.day % 5 == 0


def join_with_baseline(result_df, data_dir: str, sql: str):
    expected = run_sql(data_dir, sql)
    assert_same_rows(
        result_df.drop(result_df.columns[-1]), expected.drop_columns("guess")
    )
    return result_df.toArrow().join(expected.select([*KEY, "guess"]), KEY).to_pandas()


def test_flow_estimates_halve_median_baseline_error(spark, sample_dir, out):
    result_df = estimate_missing_flow(spark, sample_dir, out.root)
    estimates_pdf = join_with_baseline(
        result_df, sample_dir, expected_sql.DAYS_TO_ESTIMATE_FLOW
    )
    assert (
        np.isfinite(estimates_pdf.estimated_flow).all()
        and (estimates_pdf.estimated_flow >= 0).all()
    )
    observed_pdf = estimates_pdf[estimates_pdf.observed_flow > 0]
    model_error, baseline_error = (
        abs(observed_pdf[column] / observed_pdf.observed_flow - 1).median()
        for column in ("estimated_flow", "guess")
    )
    assert model_error <= baseline_error / 2
    assert collect_sorted_rows(out.table("reports", "flow_from_level").read()) == [
        (len(observed_pdf), pytest.approx(model_error, rel=0.01))
    ]


def test_rating_curve_fit_ignores_held_out_and_faulty_days(spark, tmp_path, out):
    levels = {day: 1 + n / 50 for n, day in enumerate(DAYS)}
    true_flows = {day: 3 * level**2 for day, level in levels.items()}
    flows = {day: 1e6 if is_held_out(day) else flow for day, flow in true_flows.items()}
    flows |= {DAYS[1]: 500.0, DAYS[2]: NAN}
    series_by_station = {
        "faulty": (flows, levels),
        "sound": (true_flows, levels),
        "flat": (dict.fromkeys(DAYS, 2.0), dict.fromkeys(DAYS, 1.1)),
        "short": (dict.fromkeys(DAYS[:22], 2.0), levels),
    }
    flow_rows, level_rows = (
        [
            reading(station, day, value)
            for station, series_pair in series_by_station.items()
            for day, value in series_pair[index].items()
        ]
        for index in (0, 1)
    )
    data_dir = write_tables(tmp_path, gauge_flow=flow_rows, gauge_level=level_rows)

    estimates = {
        row[:2]: row[-1]
        for row in collect_sorted_rows(estimate_missing_flow(spark, data_dir, out.root))
    }
    ground_truth = {
        "faulty": true_flows,
        "sound": true_flows,
        "flat": dict.fromkeys(DAYS, 2.0),
    }
    expected = {
        (station, day): ground_truth[station][day]
        for station in ground_truth
        for day in DAYS
        if is_held_out(day)
    }
    assert estimates == pytest.approx(
        expected | {("faulty", DAYS[2]): true_flows[DAYS[2]]}
    )

    new_levels_df = spark.createDataFrame(
        [("faulty", 10.0)], "station_id string, level double"
    )
    saved_model_df = out.table("models", "flow_from_level").read()
    assert estimate_flow(
        new_levels_df, saved_model_df
    ).first().estimated_flow == pytest.approx(300)
    curves = {
        row[0]: row[1:]
        for row in collect_sorted_rows(fit_rating_curves(spark, data_dir))
    }
    assert curves.keys() == {"faulty", "sound"} and curves["sound"] == pytest.approx(
        (90, 3, 2, 1)
    )


def test_temperature_estimates_halve_mean_baseline_error(spark, sample_dir, out):
    result_df = estimate_water_temperature(spark, sample_dir, out.root)
    estimates_pdf = join_with_baseline(
        result_df, sample_dir, expected_sql.DAYS_TO_ESTIMATE_TEMPERATURE
    )
    model_error, baseline_error = (
        abs(estimates_pdf[column] - estimates_pdf.observed_temp).mean()
        for column in ("estimated_temp", "guess")
    )
    assert (
        np.isfinite(estimates_pdf.estimated_temp).all()
        and model_error <= baseline_error / 2
    )
    assert out.table(
        "reports", "water_from_air"
    ).read().first().mean_absolute_error == pytest.approx(model_error)


def test_training_excludes_held_out_temperatures_and_fault_codes(spark, tmp_path):
    readings = [reading("L", DAYS[0], 85.0, "Water Temperature")]
    for day in DAYS:
        water_temp = 50.0 if is_held_out(day) else 4 + day.day / 2
        readings.append(reading("L", day, float(day.day), "Air Temperature"))
        readings.append(reading("L", day, water_temp, "Water Temperature"))
    estimates_df = estimate_water_temperature(
        spark, write_tables(tmp_path, logger_readings=readings)
    )
    expected = {day: 4 + day.day / 2 for day in DAYS if is_held_out(day)}
    assert dict(
        collect_sorted_rows(estimates_df, "obs_day", "estimated_temp")
    ) == pytest.approx(expected)


def test_revised_days_have_higher_risk_scores(spark, sample_dir, out):
    result_df = predict_flow_revisions(spark, sample_dir, out.root)
    assert_same_rows(
        result_df.drop("risk"), run_sql(sample_dir, expected_sql.HELD_OUT_REVISIONS)
    )
    scores_pdf = result_df.toPandas()
    auc = (
        np.sign(
            scores_pdf.risk[scores_pdf.revised].to_numpy()[:, None]
            - scores_pdf.risk[~scores_pdf.revised].to_numpy()
        ).mean()
        + 1
    ) / 2
    assert scores_pdf.risk.between(0, 1).all() and auc >= 0.75
    assert out.table("reports", "flow_revisions").read().first().auc == pytest.approx(
        auc, abs=0.005
    )


def test_training_excludes_held_out_revisions(spark, tmp_path):
    initial_readings = [
        reading("G", day, 1.0, symbol="unseen" if day.day == 10 else "B")
        for day in DAYS
    ]
    revisions = [
        reading("G", day, 2.0, loaded_at=LOADED_AT + timedelta(days=1))
        for day in DAYS
        if is_held_out(day)
    ]
    unrevised_df, revised_df = (
        predict_flow_revisions(
            spark, write_tables(tmp_path / str(len(rows)), gauge_flow=rows)
        )
        for rows in (initial_readings, initial_readings + revisions)
    )
    assert collect_sorted_rows(revised_df.select("revised").distinct()) == [(True,)]
    assert collect_sorted_rows(
        revised_df.where("risk BETWEEN 0 AND 1").drop("revised")
    ) == collect_sorted_rows(unrevised_df.drop("revised"))


def test_clusters_are_tighter_than_equal_slices_and_the_same_in_any_row_order(
    spark, sample_dir, tmp_path, out
):
    result_df = cluster_climate_stations(spark, sample_dir, out.root)
    assert_same_rows(
        result_df.drop("cluster_no"),
        run_sql(sample_dir, expected_sql.CLIMATE_STATION_MEANS),
    )
    stations_pdf = result_df.orderBy("avg_max_temp", "ec_station_id").toPandas()
    features = stations_pdf[list(FEATURES)].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = stations_pdf.cluster_no.to_numpy()
    centroids = np.array(
        [scaled_features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        set(labels) == {0, 1, 2, 3}
        and (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    )
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(scaled_features, 4)
    )
    assert (
        squared_distances[np.arange(len(scaled_features)), labels].sum()
        <= baseline_inertia
    )

    model_rows = (
        out.table("models", "climate_clusters").read().orderBy("cluster_no").collect()
    )
    assert np.allclose([row.centre for row in model_rows], centroids) and np.allclose(
        model_rows[0].means, features.mean(axis=0)
    )
    assert_same_rows(
        cluster_climate_stations(spark, write_shuffled_copy(sample_dir, tmp_path)),
        result_df,
    )


def test_cluster_quality_holds_on_small_dataset(spark, small_dir, tmp_path, out):
    test_clusters_are_tighter_than_equal_slices_and_the_same_in_any_row_order(
        spark, small_dir, tmp_path, out
    )


@pytest.mark.parametrize(
    ("rainfalls", "clusters"),
    [([0, 0, 0, 1, 2, 900], 4), ([1, 1, 2], 2), ([1], 1), ([1e308, 1e308], 1)],
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, rainfalls, clusters
):
    rows = [
        {
            "ec_station_id": str(n),
            "datetime": at(day),
            "max_temp": 0.1,
            "min_temp": -0.1,
            "total_precip": float(rainfall),
        }
        for n, rainfall in enumerate(rainfalls)
        for day in DAYS[: 20 + n]
    ]
    result_df = cluster_climate_stations(
        spark, write_tables(tmp_path, climate_daily=rows)
    )
    assert (
        len({cluster for (cluster,) in collect_sorted_rows(result_df, "cluster_no")})
        == clusters
    )


def test_drift_detection_reports_onset_and_rate_and_ignores_spikes(spark, tmp_path):
    rng = random.Random(3)
    error_fns = {
        "late": lambda n: -0.004 * max(0, n - 50),
        "always": lambda n: 0.002 * n,
        "sound": lambda n: 0.0,
        "spiky": lambda n: 0.5 if n in (20, 70, 88, 89) else 0.0,
    }
    readings = []
    for station, error_fn in error_fns.items():
        readings += [
            reading(station, date(2000, 1, 1), 1.0, param)
            for param in ("Water Level", "Sensor Depth")
        ]
        readings.append(reading(station, DAYS[5], -999.0, "Sensor Depth"))
        for n, day in enumerate(DAYS):
            level = 1 + math.sin(n / 9) / 2 + rng.gauss(0, 0.1)
            depth = 0.3 + 1.1 * level + error_fn(n) + rng.gauss(0, 0.002)
            readings += [
                reading(station, day, level),
                reading(station, day, depth, "Sensor Depth"),
            ]
    result_df = detect_sensor_drift(
        spark, write_tables(tmp_path, logger_readings=readings)
    )
    drift_by_station = {row.station_number: row for row in result_df.collect()}
    assert {
        station for station, row in drift_by_station.items() if row.is_drifting
    } == {"late", "always"}
    assert [row.gain for row in drift_by_station.values()] == pytest.approx(
        [1.1] * 4, abs=0.01
    )
    assert (
        abs((drift_by_station["late"].onset_day - DAYS[50]).days) <= 2
        and drift_by_station["always"].onset_day <= DAYS[3]
    )
    assert drift_by_station["late"].drift_m_per_day == pytest.approx(-0.004, rel=0.1)
    assert drift_by_station["sound"].onset_day is None


def test_archived_drift_handles_high_elevation_gauge_and_thirty_year_series(
    spark, tmp_path
):
    rng = random.Random(4)
    months = [date(1965 + n // 12, n % 12 + 1, 1) for n in range(360)]
    # Per station: (observation days, gauge elevation, index of the drift onset day).
    station_specs = {
        "high": (DAYS, 340, 40),
        "long": (months, 1, 330),
        "wrong clock": ([*DAYS, date(2099, 1, 1)], 1, 40),
    }
    readings = [
        reading("high", DAYS[n], fault_code)
        for n, fault_code in enumerate((-999.0, 85.0, 6999.0))
    ]
    for station, (days, elevation, onset_index) in station_specs.items():
        for n, day in enumerate(days):
            level = rng.gauss(0, 0.3)
            depth = 0.8 + level + 0.005 * max(0, n - onset_index) + rng.gauss(0, 0.002)
            readings += [
                reading(station, day, elevation + level),
                reading(station, day, depth, "Sensor Depth"),
            ]
    report_df = detect_archived_drift(
        spark, write_tables(tmp_path, logger_archive=readings)
    )
    assert collect_sorted_rows(
        report_df, "station_number", "day_count", "fault_readings", "is_drifting"
    ) == [
        ("high", 90, 3, True),
        ("long", 360, 0, True),
        ("wrong clock", 91, 0, True),
    ]
    onsets = dict(collect_sorted_rows(report_df, "station_number", "onset_day"))
    assert (
        abs((onsets["high"] - DAYS[40]).days) <= 3
        and abs((onsets["long"] - months[330]).days) <= 92
    )


def test_detected_drift_matches_depth_offset_slopes(spark, sample_dir):
    slopes = dict(
        tuple(row.values())
        for row in run_sql(sample_dir, expected_sql.DEPTH_OFFSET_SLOPES).to_pylist()
    )
    report_df = detect_sensor_drift(spark, sample_dir)
    stations_sql = "SELECT DISTINCT station_number FROM logger_readings WHERE station_number IS NOT NULL"
    assert_same_rows(
        report_df.select("station_number"), run_sql(sample_dir, stations_sql)
    )
    assert report_df.where("(is_drifting IS NULL) = (not_judged IS NULL)").isEmpty()
    evaluated_stations = [
        station
        for (station,) in collect_sorted_rows(
            report_df.where("not_judged IS NULL"), "station_number"
        )
    ]
    expected_rates = {
        station: slopes[station]
        for station in evaluated_stations
        if abs(slopes[station]) > 1e-3
    }
    actual_rates = dict(
        collect_sorted_rows(
            report_df.where("is_drifting"), "station_number", "drift_m_per_day"
        )
    )
    assert expected_rates and actual_rates == pytest.approx(expected_rates, rel=0.25)


def test_estimates_are_identical_regardless_of_row_order(spark, sample_dir, tmp_path):
    data_dirs = [sample_dir, write_shuffled_copy(sample_dir, tmp_path)]
    for job in (
        estimate_missing_flow,
        estimate_water_temperature,
        predict_flow_revisions,
    ):
        original_result, shuffled_result = map_concurrently(
            spark, data_dirs, lambda data_dir: collect_sorted_rows(job(spark, data_dir))
        ).values()
        assert original_result == shuffled_result


def test_models_handle_insufficient_data(spark, empty_dir, awkward_dir):
    jobs = [estimate_missing_flow, estimate_water_temperature, cluster_climate_stations]
    for data_dir in (empty_dir, awkward_dir):
        skipped_stations_sql = """SELECT DISTINCT station_number, NULL::BOOLEAN AS is_drifting,
                             'too few days with both level and depth' AS not_judged
                      FROM logger_readings WHERE station_number IS NOT NULL"""
        drift_df = detect_sensor_drift(spark, data_dir).select(
            "station_number", "is_drifting", "not_judged"
        )
        assert_same_rows(drift_df, run_sql(data_dir, skipped_stations_sql))
        assert not any(
            map_concurrently(
                spark, jobs, lambda job: job(spark, data_dir).count()
            ).values()
        )
        revisions_df = predict_flow_revisions(spark, data_dir).where(
            "risk BETWEEN 0 AND 1"
        )
        assert_same_rows(
            revisions_df.drop("risk"),
            run_sql(data_dir, expected_sql.HELD_OUT_REVISIONS),
        )
