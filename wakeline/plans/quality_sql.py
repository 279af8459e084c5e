"""DuckDB SQL equivalents of the data quality queries."""

from wakeline.plans.inputs_sql import (
    REPORT_COLUMNS_SQL,
    clean_reports,
    validate_reports,
    with_previous_values,
)


def _rule_violations_sql(condition: str) -> str:
    return f"SELECT {REPORT_COLUMNS_SQL} FROM {with_previous_values('position_feed')} WHERE {condition}"


QUALITY_GATE = f"SELECT {REPORT_COLUMNS_SQL}, dq_reason, rejected FROM {validate_reports('position_feed')}"

SPLIT_UPDATES = f"""
SELECT {REPORT_COLUMNS_SQL}, if(rejected, 'rejects', 'clean') AS output, if(rejected, dq_reason, NULL) AS dq_reason
FROM {validate_reports("position_updates")}"""

CLEAN_UPDATES = f"SELECT {REPORT_COLUMNS_SQL} FROM {validate_reports('position_updates')} WHERE NOT rejected"

REASON_COMBINATIONS = (
    f"SELECT dq_reason, rejected, count(*) AS n_rows FROM ({QUALITY_GATE}) GROUP BY ALL"
)

BLANKED_FIELDS = f"""
SELECT {REPORT_COLUMNS_SQL},
       coalesce(array_to_string(regexp_extract_all(dq_reason, '[sc]og_(?:missing|out_of_range)'), ';'), '')
           AS dq_reason
FROM ({QUALITY_GATE})"""

MISSING_MEASURES = f"""
SELECT raw_name AS ship_name, time, lat IS NULL AS lat_missing, lon IS NULL AS lon_missing,
       sog IS NULL AS sog_missing, cog IS NULL AS cog_missing,
       list_count([lat, lon, sog, cog]) < 4 AS any_missing
FROM {clean_reports("position_feed")}"""

SHIP_NAME_MISSING = _rule_violations_sql("coalesce(ship_name, '') = ''")
TIME_MISSING = _rule_violations_sql("time IS NULL")
TIME_NON_POSITIVE = _rule_violations_sql("time <= 0")
TIME_OUT_OF_RANGE = _rule_violations_sql("time >= 253402300800")
TIME_NOT_INCREASING = _rule_violations_sql("ship_name <> '' AND time = prev_time")
LAT_MISSING = _rule_violations_sql("lat IS NULL")
LAT_OUT_OF_RANGE = _rule_violations_sql("abs(lat) > 90")
LON_MISSING = _rule_violations_sql("lon IS NULL")
LON_OUT_OF_RANGE = _rule_violations_sql("abs(lon) > 180")
GPS_ZERO_COORDINATES = _rule_violations_sql("lat = 0 AND lon = 0")
SOG_MISSING = _rule_violations_sql("sog IS NULL")
SOG_OUT_OF_RANGE = _rule_violations_sql("sog < 0 OR sog > 100")
SOG_EXTREME_DIFF = _rule_violations_sql(
    "ship_name <> '' AND prev_time IS NOT NULL AND nullif(abs(sog - prev_sog), 'nan') > 40"
)
COG_MISSING = _rule_violations_sql("cog IS NULL")
COG_OUT_OF_RANGE = _rule_violations_sql("cog < 0 OR cog > 360")
