"""Station audits: consistency between station lists, stored records and observations, plus proximity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    expr,
    least,
    lit,
    lower,
    stddev_pop,
    struct,
    trim,
    try_divide,
    when,
)

from obsync.functions.geo import distance_m, is_valid_coordinate
from obsync.functions.values import is_plausible_temperature, rounded
from obsync.operators.keyed import (
    first_per_key,
    union_with_label,
    lookup_join,
    union_all,
)
from obsync.operators.reshape import filter_measures
from obsync.operators.series import day_coverage
from obsync.operators.spatial import nearest_within, with_site
from obsync.operators.station_lists import ACTIVE
from obsync.operators.stations import (
    POSITION,
    STATION_KEY,
    build_catalogue,
    deduplicate_stored_stations,
)
from obsync.runs import ALL_DAYS, DEFAULT_RUN, LOOKBACK_DAYS, DayRange, Run
from obsync.schemas import DAY_KEY
from obsync.session import map_concurrently
from obsync.sinks.scratch import materialise
from obsync.sources.tables import InputTables
from obsync.specs import CLIMATE, LOGGER, SOURCES, Source, Tables, get_keyed_table

# Maps each sensor column in the logger list to the measure it reports.
SENSOR_MEASURES = {
    "water_temperature": "water_temperature",
    "staff_gauge": "water_level",
    "voltage": "voltage",
    "barometric_pressure": "pressure",
}

# Correlation is not meaningful when temperatures vary by less than the sensor resolution.
_MIN_SPREAD_DEGREES = 0.01

_STATION_KEY = ["source", "station_id"]


def station_metadata_drift(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find stations whose stored name or position differs from the station list. The sync never updates names."""
    tables = InputTables(spark, data_dir)
    stored = deduplicate_stored_stations(tables["stored_stations"]).select(
        *STATION_KEY,
        "id",
        "location_name",
        *[rounded(name).alias(f"stored_{name}") for name in POSITION],
    )
    same_name = expr("station_name <=> location_name")
    same_position = expr(
        "latitude <=> stored_latitude AND longitude <=> stored_longitude"
    )
    same_normalised_name = lower(trim("station_name")) == lower(trim("location_name"))
    return (
        build_catalogue(tables, run.run_date.year)
        .join(stored, STATION_KEY)
        .filter(~(same_name & same_position))
        .select(
            *_STATION_KEY,
            "id",
            "station_name",
            "location_name",
            when(same_name, "same")
            .when(same_normalised_name, "cosmetic")
            .otherwise("renamed")
            .alias("name_change"),
            distance_m(*POSITION, "stored_latitude", "stored_longitude").alias(
                "moved_m"
            ),
        )
    )


def station_freshness(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check each station's status against the freshness of its data.

    An active station with no value in the last 31 days is 'silent'; a non-active station with one is 'unexpected'.
    """
    tables = InputTables(spark, data_dir)
    last_days = union_with_label(
        "source",
        map_concurrently(
            spark, SOURCES, lambda source: _get_last_observed_days(tables, source, run)
        ),
    )
    staleness_days = datediff(lit(run.run_date), "last_day")
    is_fresh = coalesce(staleness_days <= LOOKBACK_DAYS, lit(False))
    is_active = col("status").eqNullSafe(ACTIVE)
    verdict = (
        when(is_active == is_fresh, "ok")
        .when(is_active, "silent")
        .otherwise("unexpected")
    )
    stations = build_catalogue(tables, run.run_date.year).join(
        last_days, _STATION_KEY, "left"
    )
    return stations.select(
        *_STATION_KEY,
        "status",
        "last_day",
        staleness_days.alias("days_silent"),
        verdict.alias("verdict"),
    )


def _get_last_observed_days(tables: Tables, source: Source, run: Run) -> DataFrame:
    observations = union_all(source.observations(tables, DayRange(end=run.run_date)))
    non_null_observations = observations.dropna(
        how="all", subset=list(source.observed_values)
    )
    return non_null_observations.groupBy("station_id").agg(
        F.max("obs_day").alias("last_day")
    )


def sensor_list_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that are declared in the logger list but never report, or that report without being declared."""
    tables = InputTables(spark, data_dir)
    loggers = (
        tables["logger_stations"]
        .filter("station_id IS NOT NULL")
        .select("station_id", "row_id", *SENSOR_MEASURES)
    )
    declarations = first_per_key(loggers, ["station_id"], ["row_id"]).unpivot(
        "station_id", list(SENSOR_MEASURES), "sensor", "declared"
    )
    readings = filter_measures(
        LOGGER.keyed(tables["logger_readings"], ALL_DAYS),
        list(SENSOR_MEASURES.values()),
    )
    coverage = day_coverage(
        readings.filter("obs_value IS NOT NULL"), ["station_id", "measure"]
    )
    measure_to_sensor = {measure: sensor for sensor, measure in SENSOR_MEASURES.items()}
    sensor_coverage = coverage.replace(
        measure_to_sensor, subset="measure"
    ).withColumnRenamed("measure", "sensor")
    joined = declarations.join(
        sensor_coverage, ["station_id", "sensor"], "left"
    ).fillna({"reported_days": 0})
    return joined.filter("(declared <=> true) != (reported_days > 0)")


def nearest_climate_station(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    radius_m: float = 25_000.0,
) -> DataFrame:
    """Match each logger and gauge to the nearest active climate station within the radius, if there is one."""
    stations = materialise(
        build_catalogue(InputTables(spark, data_dir), run.run_date.year).select(
            *_STATION_KEY, "status", *POSITION
        )
    )
    is_climate = col("source") == CLIMATE.name
    water_stations = stations.filter(~is_climate)
    climate_stations = stations.filter(
        is_climate & (col("status") == ACTIVE) & is_valid_coordinate()
    )
    nearest = nearest_within(
        water_stations.filter(is_valid_coordinate()),
        climate_stations.withColumnRenamed("station_id", "target"),
        radius_m,
    )
    return lookup_join(water_stations, nearest, POSITION).select(
        *_STATION_KEY, col("target").alias("climate_station_id"), "distance_m"
    )


def air_temperature_cross_check(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    radius_m: float = 25_000.0,
) -> DataFrame:
    """Compare each logger's daily mean air temperature with that of its nearest active climate station.

    A large ``bias`` points to a faulty or sunlit sensor, and a low ``correlation`` to a wrong position or clock.
    """
    tables = InputTables(spark, data_dir)

    def compute_daily_mean(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return (
            df.filter(is_plausible_temperature(value_col))
            .groupBy(*DAY_KEY)
            .agg(avg(value_col).alias(output_col))
        )

    logger_means = compute_daily_mean(
        filter_measures(
            get_keyed_table(tables, "logger_readings"), ["air_temperature"]
        ),
        "obs_value",
        "own",
    )
    climate_means = compute_daily_mean(
        get_keyed_table(tables, "climate_daily"), "mean_temp", "official"
    )
    station_pairs = nearest_climate_station(spark, data_dir, run, radius_m).filter(
        col("source") == LOGGER.name
    )
    matched = logger_means.join(station_pairs, "station_id").filter(
        "obs_day IS NOT NULL AND climate_station_id IS NOT NULL"
    )
    join_keys = ["climate_station_id", "obs_day"]
    paired_means = lookup_join(
        matched, climate_means.toDF(*join_keys, "official"), join_keys, "inner"
    )
    has_variance = (
        least(stddev_pop("own"), stddev_pop("official")) >= _MIN_SPREAD_DEGREES
    )
    correlation = try_divide(
        covar_pop("own", "official"), stddev_pop("own") * stddev_pop("official")
    )
    return LOGGER.with_own_id(
        paired_means.groupBy("station_id", "climate_station_id", "distance_m").agg(
            expr("count(*) AS day_count"),
            expr("avg(own - official) AS bias"),
            when(has_variance, correlation).alias("correlation"),
        )
    )


def colocated_station_groups(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, radius_m: float = 100.0
) -> DataFrame:
    """Cluster stations from all sources into sites to detect a site registered under multiple IDs.

    A site is a connected component of stations within the radius of each other, so membership is transitive. Each
    site is identified by its smallest station key.
    """
    stations = (
        build_catalogue(InputTables(spark, data_dir), run.run_date.year)
        .filter(is_valid_coordinate())
        .select(*_STATION_KEY, *POSITION)
    )
    clustered = materialise(
        with_site(materialise(stations), radius_m).select(*_STATION_KEY, "site")
    )
    sites = clustered.groupBy("site").agg(
        F.min(struct(*_STATION_KEY)).alias("first"), count("*").alias("site_size")
    )
    return lookup_join(clustered, sites, ["site"], "inner").selectExpr(
        *_STATION_KEY,
        "first.source AS site_source",
        "first.station_id AS site_station_id",
        "site_size",
    )
