"""Explicit schemas. Nothing is inferred, so an empty or corrupt file cannot change column types.

`sog` is speed over ground in knots and `cog` is course over ground in degrees. `time` is epoch
seconds as received. Timestamps are timezone-naive and represent UTC.
"""

MEASURES = ("lat", "lon", "sog", "cog")
MOTION = ("rot", "acceleration", "distance_traveled")
REPORT_KEY = ("ship_name", "time")
FIX_KEY = ("ship_name", "time_ts")
REPORT_COLUMNS = (*REPORT_KEY, *MEASURES)
FIX_COLUMNS = (*FIX_KEY, *MEASURES, *MOTION)

RAW_REPORTS = (
    "ship_name STRING, time DOUBLE, lat FLOAT, lon FLOAT, sog FLOAT, cog FLOAT"
)
REPORTS = (
    "ship_name STRING, time DOUBLE, lat DOUBLE, lon DOUBLE, sog DOUBLE, cog DOUBLE"
)
TEXT_REPORTS = (
    "ship_name STRING, time STRING, lat STRING, lon STRING, sog STRING, cog STRING"
)
DELIVERED_REPORTS = f"{RAW_REPORTS}, batch_no INT"

FIXES = (
    "ship_name STRING, time_ts TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE, sog DOUBLE, cog DOUBLE, "
    "rot DOUBLE, acceleration DOUBLE, distance_traveled DOUBLE, elt_published_at TIMESTAMP_NTZ"
)
REJECTS = (
    "ship_name STRING, raw_time DOUBLE, lat DOUBLE, lon DOUBLE, sog DOUBLE, cog DOUBLE, "
    "dq_reason STRING, elt_rejected_at TIMESTAMP_NTZ"
)
RUN_LOG = (
    "run_id BIGINT, run_at TIMESTAMP_NTZ, source_db STRING, target_db STRING, "
    "delta_rows BIGINT, clean_rows BIGINT, rejected_rows BIGINT, published_rows BIGINT"
)
LIMIT_PROFILES = (
    "profile_name STRING, lat_min DOUBLE, lat_max DOUBLE, lon_min DOUBLE, lon_max DOUBLE, "
    "sog_min DOUBLE, sog_max DOUBLE, max_sog_diff DOUBLE, cog_min DOUBLE, cog_max DOUBLE"
)
PLAIN_FIXES = "ship_name STRING, time_ts TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE, sog DOUBLE, cog DOUBLE"
EVENTS = (
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE"
)

TABLES = {
    "position_feed": RAW_REPORTS,
    "position_updates": DELIVERED_REPORTS,
    "position_text": TEXT_REPORTS,
    "silver_positions": FIXES,
    "silver_rejects": REJECTS,
    "load_runs": RUN_LOG,
    "quality_limits": LIMIT_PROFILES,
    "watched_ships": "ship_name STRING",
    "coastal_positions": PLAIN_FIXES,
    "events": EVENTS,
}
