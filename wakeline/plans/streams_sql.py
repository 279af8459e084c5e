"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from wakeline.plans.inputs_sql import (
    LEGS,
    REPORT_COLUMNS_SQL,
    best,
    build_load_ctes,
    placed,
    timestamp,
    is_valid_time,
    validate_reports,
)


def _build_ingest_query(n_deliveries: int) -> str:
    """Chain one load per delivery. SQL cannot loop, so the query is unrolled up to `n_deliveries`."""
    delivery_numbers = range(1, n_deliveries + 1)
    load_ctes = [
        build_load_ctes(
            f"run{n}",
            f"(SELECT {REPORT_COLUMNS_SQL} FROM numbered WHERE delivery = {n})",
            f"run{n - 1}_silver",
        )
        for n in delivery_numbers
    ]
    appended_row_queries = [
        f"FROM run{n}_appended, (SELECT DISTINCT batch_no FROM numbered WHERE delivery = {n})"
        for n in delivery_numbers
    ]
    return f"""
    WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY batch_no) AS delivery FROM position_updates),
         run0_silver AS (FROM silver_positions), {", ".join(load_ctes)}
    {" UNION ALL ".join(appended_row_queries)}"""


_SPEED_READINGS = f"""(
    SELECT DISTINCT ship_name, time_ts, sog FROM {placed("position_updates")} WHERE sog BETWEEN 0 AND 100)"""

STREAM_INGEST = _build_ingest_query(n_deliveries=4)

STREAM_BEST_REPORT = f"FROM {best('position_updates')}"

STREAM_LATEST_POSITION = f"""
SELECT DISTINCT ON (ship_name) * FROM (
    SELECT ship_name, time_ts, lat, lon, if(sog BETWEEN 0 AND 100, sog, NULL) AS sog,
           if(cog BETWEEN 0 AND 360, cog, NULL) AS cog
    FROM {placed("position_feed")} WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0))
ORDER BY ship_name, time_ts DESC, lat, lon, sog, cog"""

STREAM_RULE_COUNTS = f"""
WITH coded AS (
    SELECT CASE WHEN {is_valid_time("time")} THEN date_trunc('hour', {timestamp("time")}) END AS hour_start,
           list_filter(codes, lambda code: code NOT IN ('time_not_increasing', 'sog_extreme_diff')) AS own
    FROM {validate_reports("position_feed")})
SELECT hour_start, code, count(*) AS n_rows
FROM (SELECT hour_start, unnest(if(len(own) = 0, ['ok'], own)) AS code FROM coded) GROUP BY ALL"""

STREAM_SLIDING_SPEED = f"""
SELECT ship_name, window_start, count(*) AS n_readings, avg(sog) AS mean_sog, max(sog) AS max_sog
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, time_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM {_SPEED_READINGS})
GROUP BY ALL"""

STREAM_SPEED_ALERTS = f"""
WITH quartiles AS (
    SELECT ship_name, quantile_cont(sog, 0.25) AS q1, quantile_cont(sog, 0.75) AS q3
    FROM silver_positions WHERE sog >= 2 GROUP BY ship_name HAVING count(*) >= 20)
SELECT ship_name, time_ts, sog, q3 + 1.5 * (q3 - q1) AS speed_limit
FROM {_SPEED_READINGS} JOIN quartiles USING (ship_name) WHERE sog > speed_limit"""

STREAM_TRACK_SESSIONS = f"""
SELECT ship_name, min(time_ts) AS start_ts, max(time_ts) AS end_ts, count(*) AS n_fixes, max(sog) AS max_sog
FROM (SELECT *, count(*) FILTER (leg_micros > 1800e6) OVER (PARTITION BY ship_name ORDER BY time_ts) AS breaks
      FROM {LEGS})
GROUP BY ship_name, breaks"""

STREAM_DAILY_DISTANCE = f"""
SELECT ship_name, time_ts::DATE AS fix_day, count(*) AS n_fixes, coalesce(sum(leg_miles), 0) AS miles
FROM {LEGS} GROUP BY ALL"""
