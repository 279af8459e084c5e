"""DuckDB SQL equivalents of the publishing and table maintenance jobs."""

from wakeline.plans.inputs_sql import (
    FIX_COLUMNS_SQL,
    LEGS,
    REJECT_COLUMNS_SQL,
    best,
    clean_reports,
    build_initial_load_query,
    build_load_ctes,
    timestamp,
    turn,
    is_valid_time,
    validate_reports,
)

INIT_TABLES = """
SELECT 'silver' AS table_name, count(*) AS n_rows FROM silver_positions UNION ALL SELECT 'rejects', 0"""

DEDUP_PUBLISH_BATCH = build_initial_load_query("position_updates")

ANTI_JOIN_PUBLISH_GUARD = f"""
FROM ({build_initial_load_query("position_feed")}) ANTI JOIN silver_positions USING (ship_name, time_ts)"""

PUBLISH_POSITIONS = f"SELECT {FIX_COLUMNS_SQL} FROM silver_positions UNION ALL {ANTI_JOIN_PUBLISH_GUARD}"

PUBLISH_REJECTS = f"""
SELECT * EXCLUDE (elt_rejected_at) FROM silver_rejects
UNION ALL
SELECT {REJECT_COLUMNS_SQL} FROM {validate_reports(best("position_updates"))} WHERE rejected"""

AUDIT_STAMP = f"""
WITH {build_load_ctes("run", "position_updates")}
SELECT table_name, TIMESTAMP '2024-04-02' AS written_at, count(*) AS n_rows
FROM (SELECT 'silver' AS table_name FROM run_appended
      UNION ALL SELECT 'rejects' FROM run_checked WHERE rejected)
GROUP BY table_name"""

CONSTRAINT_CHECK = f"""
WITH offered AS (
    SELECT ship_name, CASE WHEN {is_valid_time("time")} THEN {timestamp("time")} END AS time_ts, count(*) AS n_rows
    FROM {clean_reports("position_feed")} GROUP BY ALL)
SELECT o.ship_name, o.time_ts,
       CASE WHEN o.ship_name IS NULL OR o.time_ts IS NULL THEN 'null_key'
            WHEN s.lat IS NOT NULL THEN 'already_published'
            WHEN n_rows > 1 THEN 'repeated_key' END AS violation,
       n_rows
FROM offered o LEFT JOIN silver_positions s USING (ship_name, time_ts)
WHERE violation IS NOT NULL"""

FEATURE_BACKFILL = f"""
SELECT ship_name, time_ts, turned AS rot, sped_up AS acceleration, leg_miles AS distance_traveled
FROM (SELECT *, {turn("prev_cog", "cog")} AS turned, sog - prev_sog AS sped_up FROM {LEGS}) l
WHERE coalesce(abs(l.rot - turned) > 0.001, l.rot IS DISTINCT FROM turned)
   OR coalesce(abs(l.acceleration - sped_up) > 0.001, l.acceleration IS DISTINCT FROM sped_up)
   OR coalesce(abs(l.distance_traveled - leg_miles) > 0.001,
               l.distance_traveled IS DISTINCT FROM leg_miles)"""

CORRECTIONS_UPSERT = f"""
SELECT ship_name, time_ts, if(s.lat IS NULL, 'insert', 'update') AS action,
       i.lat, i.lon, coalesce(i.sog, s.sog) AS sog, coalesce(i.cog, s.cog) AS cog
FROM ({build_initial_load_query("position_feed")}) i LEFT JOIN silver_positions s USING (ship_name, time_ts)
WHERE [i.lat, i.lon, coalesce(i.sog, s.sog), coalesce(i.cog, s.cog)]
      IS DISTINCT FROM [s.lat, s.lon, s.sog, s.cog]"""

DAILY_SUMMARY_REFRESH = """
SELECT ship_name, time_ts::DATE AS fix_day, count(*) AS n_fixes, min(time_ts) AS first_ts,
       max(time_ts) AS last_ts, coalesce(sum(distance_traveled), 0) AS miles, avg(sog) AS mean_sog,
       CASE WHEN bool_and(is_new) THEN 'insert' WHEN bool_or(is_new) THEN 'update' ELSE 'keep' END AS action
FROM (SELECT *, elt_published_at::DATE = max(elt_published_at::DATE) OVER () AS is_new FROM silver_positions)
GROUP BY ALL"""

REJECTS_COMPACTION = """
SELECT ship_name, raw_time, lat, lon, sog, cog, dq_reason, count(*) AS times_rejected,
       count(DISTINCT elt_rejected_at) AS n_runs, min(elt_rejected_at) AS first_rejected_at,
       max(elt_rejected_at) AS last_rejected_at
FROM silver_rejects GROUP BY ALL"""

CORRECTION_CYCLE = f"""
WITH incoming AS MATERIALIZED ({build_initial_load_query("position_feed")}),
merged AS MATERIALIZED (
    SELECT ship_name, time_ts, coalesce(i.lat, s.lat) AS lat, coalesce(i.lon, s.lon) AS lon,
           coalesce(i.sog, s.sog) AS sog, coalesce(i.cog, s.cog) AS cog, s.lat IS NULL AS is_new,
           if(is_new, i.rot, s.rot) AS rot, if(is_new, i.acceleration, s.acceleration) AS acceleration,
           if(is_new, i.distance_traveled, s.distance_traveled) AS distance_traveled,
           [s.lat, s.lon, s.sog, s.cog] AS stored
    FROM incoming i FULL JOIN silver_positions s USING (ship_name, time_ts))
SELECT m.ship_name, m.time_ts::DATE AS fix_day, count(*) AS n_fixes, min(m.time_ts) AS first_ts,
       max(m.time_ts) AS last_ts,
       coalesce(sum(if(r.time_ts IS NULL, m.distance_traveled, r.distance_traveled)), 0) AS miles,
       avg(sog) AS mean_sog,
       CASE WHEN bool_and(is_new) THEN 'insert'
            WHEN bool_or(r.time_ts IS NOT NULL OR stored IS DISTINCT FROM [lat, lon, sog, cog]) THEN 'update'
            ELSE 'keep' END AS action
FROM merged m LEFT JOIN ({FEATURE_BACKFILL.replace("silver_positions", "merged")}) r USING (ship_name, time_ts)
GROUP BY ALL"""

RUN_ROLLBACK = f"""
WITH marked AS (
    SELECT *, elt_published_at NOT IN (SELECT run_at FROM load_runs) AS undone FROM silver_positions),
remaining AS (
    SELECT *, lag(undone) OVER (PARTITION BY ship_name ORDER BY time_ts) AS follows_undone
    FROM marked QUALIFY NOT undone)
SELECT 'repair' AS action, ship_name, time_ts, elt_published_at AS run_at, {turn("prev_cog", "cog")} AS rot,
       sog - prev_sog AS acceleration, leg_miles AS distance_traveled
FROM {LEGS.replace("silver_positions", "remaining")} WHERE follows_undone
UNION ALL
SELECT 'delete_fix', ship_name, time_ts, elt_published_at, NULL, NULL, NULL FROM marked WHERE undone
UNION ALL
SELECT 'delete_reject', ship_name, NULL, elt_rejected_at, NULL, NULL, NULL
FROM silver_rejects WHERE elt_rejected_at NOT IN (SELECT run_at FROM load_runs)"""
