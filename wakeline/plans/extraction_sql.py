"""DuckDB SQL equivalents of the extraction jobs."""

from wakeline.plans.inputs_sql import (
    BOTH_FEEDS,
    best,
    clean_reports,
    parse_double,
    timestamp,
    trim_name,
    cast_reports_sql,
    filter_unpublished,
)

SCAN_POSITIONS = f"FROM {cast_reports_sql('position_feed')}"

COERCE_NUMERIC = f"""
SELECT * EXCLUDE (n_given), (n_given - list_count([time, lat, lon, sog, cog]))::INT AS n_unreadable
FROM (
    SELECT {trim_name("t.ship_name")} AS ship_name, {parse_double("t.time")} AS time, {parse_double("t.lat")} AS lat,
           {parse_double("t.lon")} AS lon, {parse_double("t.sog")} AS sog, {parse_double("t.cog")} AS cog,
           list_count([t.time, t.lat, t.lon, t.sog, t.cog]) AS n_given
    FROM position_text t)"""

NORMALIZE_NAME = f"""
SELECT f.ship_name AS raw_name, {trim_name("f.ship_name")} AS ship_name, count(*) AS n_rows
FROM position_feed f GROUP BY f.ship_name"""

EPOCH_TO_TIMESTAMP = f"SELECT ship_name, time, {timestamp('time')} AS time_ts FROM {cast_reports_sql('position_feed')}"

TIMESTAMP_TO_EPOCH = (
    "SELECT ship_name, time_ts, epoch_us(time_ts) / 1e6 AS time FROM silver_positions"
)

DEDUP_MOST_COMPLETE = f"FROM {best('position_feed')}"

ANTI_JOIN_NEW_ROWS = (
    f"FROM {filter_unpublished(cast_reports_sql('position_feed'), 'silver_positions')}"
)

EXTRACT_DELTA = f"FROM {filter_unpublished(best('position_feed'), 'silver_positions')}"

PARAMETERIZED_SQL = f"""
SELECT table_name, ship_name, count(*) AS n_rows,
       count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180
                        AND sog BETWEEN 0 AND 100 AND cog BETWEEN 0 AND 360) AS n_within
FROM {BOTH_FEEDS} GROUP BY ALL"""

SQL_OVER_DATAFRAME = f"""
SELECT ship_name, count(*) AS batch_rows,
       (SELECT count(*) FROM silver_positions s WHERE s.ship_name = b.ship_name) AS stored_rows,
       (SELECT max(time_ts) FROM silver_positions s WHERE s.ship_name = b.ship_name) AS last_stored_ts
FROM {clean_reports("position_updates")} b WHERE ship_name <> '' GROUP BY ship_name"""
