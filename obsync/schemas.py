"""Input table schemas and mappings from source columns to service fields."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Composite key that identifies daily rows and stored records within the library.
DAY_KEY = ["station_id", "obs_day"]

# Values of the ``op`` column. CREATE is for stations missing from the service; ADD is for missing daily rows.
CREATE = "create"
ADD = "add"
UPDATE = "update"
UNCHANGED = "unchanged"

# Columns compared for each source, mapped from source column name to service field name.
LOGGER_FIELDS = {
    "water_level": "water_level_staff_gauge_calibrated",
    "sensor_depth": "water_level_compensated_m",
    "water_temperature": "temperature_c",
    "pressure": "barometric_pressure_m",
}
GAUGE_FIELDS = {
    "flow": "water_flow_calibrated_mps",
    "level": "water_level_staff_gauge_calibrated",
    "pub_status": "published",
}
CLIMATE_FIELDS = {
    "max_temp": "max_temperature_c",
    "max_temp_flag": "max_temp_flag",
    "min_temp": "min_temperature_c",
    "min_temp_flag": "min_temperature_flag",
    "mean_temp": "mean_temperature_c",
    "mean_temp_flag": "mean_temperature_flag",
    "heat_deg_days": "heat_degree_days_c",
    "heat_deg_days_flag": "heat_degree_days_flag",
    "cool_deg_days": "cool_degree_days_c",
    "cool_deg_days_flag": "cool_degree_days_flag",
    "total_rain": "total_rain_mm",
    "total_rain_flag": "total_rain_flag",
    "total_snow": "total_snow_cm",
    "total_snow_flag": "total_snow_flag",
    "total_precip": "total_precipitation_mm",
    "total_precip_flag": "total_precipitation_flag",
    "snow_on_grnd": "snow_on_ground_cm",
    "snow_on_grnd_flag": "snow_on_ground_flag",
    "dir_of_max_gust": "direction_max_gust_tens_degree",
    "dir_of_max_gust_flag": "direction_max_gust_flag",
    "spd_of_max_gust": "speed_max_gust_kmh",
    "spd_of_max_gust_flag": "speed_max_gust_flag",
}

LOGGER_MEASURES = list(LOGGER_FIELDS)
CLIMATE_MEASURES = [name for name in CLIMATE_FIELDS if not name.endswith("_flag")]
WATER_FIELDS = [GAUGE_FIELDS["flow"], *LOGGER_FIELDS.values()]


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CLIMATE_TYPES = {
    name: DOUBLE if name in CLIMATE_MEASURES else STRING for name in CLIMATE_FIELDS
}
_STORED_STATION_SCHEMA = struct_of(
    station_id=STRING, location_name=STRING, prov_terr_state_lc=STRING
)
_LOGGER_SERIES_SCHEMA = struct_of(
    station_number=STRING,
    station_name=STRING,
    obs_date=TIMESTAMP,
    obs_value=DOUBLE,
    param=STRING,
    num_observations=LONG,
    loaded_at=TIMESTAMP,
)
_GAUGE_SERIES_SCHEMA = struct_of(
    station_number=STRING,
    obs_date=TIMESTAMP,
    param=STRING,
    obs_value=DOUBLE,
    symbol=STRING,
    pub_status=STRING,
    loaded_at=TIMESTAMP,
)

TABLES = {
    "logger_stations": struct_of(
        row_id=LONG,
        station_id=STRING,
        station_name=STRING,
        station_url_name=STRING,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        water_temperature=BOOLEAN,
        staff_gauge=BOOLEAN,
        voltage=BOOLEAN,
        barometric_pressure=BOOLEAN,
        lat=DOUBLE,
        lon=DOUBLE,
        site_info=STRING,
    ),
    "climate_stations": struct_of(
        row_id=LONG,
        station_name=STRING,
        province=STRING,
        climate_id=STRING,
        station_id=DOUBLE,
        wmo_id=STRING,
        tc_id=STRING,
        latitude_dd=DOUBLE,
        longitude_dd=DOUBLE,
        latitude=DOUBLE,
        longitude=DOUBLE,
        elevation_m=DOUBLE,
        first_year=LONG,
        last_year=LONG,
        hly_first_year=DOUBLE,
        hly_last_year=DOUBLE,
        dly_first_year=DOUBLE,
        dly_last_year=DOUBLE,
        mly_first_year=DOUBLE,
        mly_last_year=DOUBLE,
    ),
    "gauge_stations": struct_of(
        row_id=LONG,
        station_number=STRING,
        station_name=STRING,
        prov_terr_state_loc=STRING,
        hyd_status=STRING,
        drainage_area_gross=DOUBLE,
        drainage_area_effect=DOUBLE,
        rhbn=STRING,
        real_time=STRING,
        longitude=DOUBLE,
        latitude=DOUBLE,
        datum_id=DOUBLE,
    ),
    "logger_readings": _LOGGER_SERIES_SCHEMA,
    "logger_archive": _LOGGER_SERIES_SCHEMA,
    "climate_daily": struct_of(
        ec_station_id=STRING,
        station_name=STRING,
        datetime=TIMESTAMP,
        **_CLIMATE_TYPES,
        loaded_at=TIMESTAMP,
    ),
    "gauge_flow": _GAUGE_SERIES_SCHEMA,
    "gauge_level": _GAUGE_SERIES_SCHEMA,
    "stored_stations": struct_of(
        id=LONG,
        station_id=STRING,
        monitoring_type=STRING,
        monitoring_status=STRING,
        owner_code=INT,
        location_name=STRING,
        longitude=DOUBLE,
        latitude=DOUBLE,
        prov_terr_state_lc=STRING,
    ),
    "stored_water": struct_of(
        id=LONG,
        station=_STORED_STATION_SCHEMA,
        datetime=STRING,
        **dict.fromkeys(WATER_FIELDS, DOUBLE),
        published=BOOLEAN,
        owner_code=INT,
        comments=STRING,
    ),
    "stored_climate": struct_of(
        id=LONG,
        station=_STORED_STATION_SCHEMA,
        datetime=STRING,
        **{
            CLIMATE_FIELDS[name]: data_type
            for name, data_type in _CLIMATE_TYPES.items()
        },
        published=BOOLEAN,
        owner_code=INT,
        comments=STRING,
    ),
    "service_pages": struct_of(
        page_id=LONG,
        page_url=STRING,
        first_page=BOOLEAN,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "inbox_lines": struct_of(file_name=STRING, line_no=LONG, line_text=STRING),
}
