"""Input table schemas and column groups shared across the library."""

HOUR_KEY = ("site_id", "obs_ts")
READING_KEY = ("site_id", "obs_ts", "route")

WEATHER_MEASURES = ("temperature_2m", "precipitation", "wind_speed_10m")
AIR_MEASURES = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "ozone",
    "sulphur_dioxide",
)
MEASURES = WEATHER_MEASURES + AIR_MEASURES

READING_VALUES = (
    "obs_ts",
    "route",
    "avg_speed",
    "max_speed",
    "travel_time",
    "reliability",
    "status",
    "road_class",
    "latitude",
    "longitude",
)
READING_NUMBERS = (
    "avg_speed",
    "max_speed",
    "travel_time",
    "reliability",
    "latitude",
    "longitude",
)

# Feature and target columns for the nitrogen dioxide models.
FEATURES = (
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_kmh",
    "rain_flag",
    "carbon_monoxide",
    "ozone",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "month_of_year",
)
TARGET = "nitrogen_dioxide"
MODEL_VARIABLES = (*FEATURES, TARGET)

_RUN_RESPONSE_SCHEMA = (
    "run_id bigint, site_id bigint, fetched_at timestamp, body string"
)

TABLE_SCHEMAS = {
    "sites": "site_id bigint, site_name string, latitude double, longitude double",
    "zones": "zone_id bigint, site_id bigint, zone_name string, latitude double, longitude double, weight double",
    "traffic_readings": (
        "reading_id bigint, site_id bigint, obs_ts timestamp, route string, avg_speed double, "
        "max_speed double, travel_time double, reliability double, status string, road_class string, "
        "latitude double, longitude double, ingested_at timestamp"
    ),
    "traffic_responses": "response_id bigint, site_id bigint, fetched_at timestamp, body string",
    "traffic_documents": "doc_id bigint, site_id bigint, body string",
    "traffic_files": "file_id bigint, site_id bigint, csv_text string",
    "weather_responses": _RUN_RESPONSE_SCHEMA,
    "air_responses": _RUN_RESPONSE_SCHEMA,
    "env_hours": "site_id bigint, obs_ts timestamp, "
    + ", ".join(f"{name} double" for name in MEASURES),
    "env_documents": (
        "doc_id bigint, site_id bigint, time_text string, "
        + ", ".join(f"{name} string" for name in MEASURES)
    ),
    "model_reports": "report_id bigint, site_id bigint, created_at timestamp, body string",
    "scenario_requests": (
        "request_id bigint, site_id bigint, requested_at timestamp, temperature_2m double, "
        "precipitation double, wind_speed_10m double, wind_kmh double, carbon_monoxide double, ozone double, "
        "hour_of_day int, day_of_week int, month_of_year int, rain_flag int"
    ),
}
