"""DuckDB SQL equivalents of the monitoring jobs for the target, the quarantine table and the source feeds."""

from wakeline.plans.inputs_sql import (
    LIMITS_WITH_DEFAULTS,
    best,
    clean_reports,
    placed,
    timestamp,
    cast_reports_sql,
    is_valid_time,
    validate_reports,
)

_REJECTS_WITH_VALID_KEYS = f"""(
    SELECT *, {timestamp("raw_time")} AS time_ts FROM silver_rejects
    WHERE ship_name <> '' AND {is_valid_time("raw_time")})"""

TABLE_COUNTS = """
SELECT 'silver_positions' AS table_name, count(*) AS n_rows FROM silver_positions
UNION ALL
SELECT 'silver_rejects', count(*) FROM silver_rejects"""

DUPLICATE_KEYS = f"""
SELECT 'position_feed' AS table_name, count(*) FILTER (n > 1) AS duplicate_keys
FROM (SELECT count(*) AS n FROM {cast_reports_sql("position_feed")} GROUP BY ship_name, time)
UNION ALL
SELECT 'silver_positions', count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM silver_positions GROUP BY ship_name, time_ts)"""

TARGET_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER (copy_no = 2) AS duplicate_keys,
           count(*) - count(ship_name) AS null_names, count(*) - count({time_col}) AS null_times,
           count(*) - count(lat) AS null_lats, count(*) - count(lon) AS null_lons
    FROM (SELECT *, row_number() OVER (PARTITION BY ship_name, {time_col}) AS copy_no FROM {table})"""
    for table, time_col in [
        ("silver_positions", "time_ts"),
        ("silver_rejects", "raw_time"),
    ]
)

LOAD_RECONCILIATION = """
WITH reported AS (
    SELECT run_at, count(*) AS n, sum(published_rows) AS published, sum(rejected_rows) AS rejected
    FROM load_runs GROUP BY ALL)
SELECT run_at, coalesce(n, 0) AS n_summaries,
       (coalesce(fixes, 0) - coalesce(published, 0))::BIGINT AS published_gap,
       (coalesce(rejects, 0) - coalesce(rejected, 0))::BIGINT AS rejected_gap,
       CASE WHEN n IS NULL THEN 'unlogged' WHEN published_gap = 0 AND rejected_gap = 0 THEN 'ok'
            ELSE 'mismatch' END AS status
FROM reported
FULL JOIN (SELECT elt_published_at AS run_at, count(*) AS fixes FROM silver_positions GROUP BY 1)
    USING (run_at)
FULL JOIN (SELECT elt_rejected_at AS run_at, count(*) AS rejects FROM silver_rejects GROUP BY 1)
    USING (run_at)"""

REJECT_REASON_TREND = """
WITH coded AS (
    SELECT ship_name, elt_rejected_at::DATE AS reject_day,
           count(*) OVER (PARTITION BY elt_rejected_at::DATE) AS day_rows,
           list_distinct(regexp_extract_all(dq_reason, '[^;]+')) AS codes
    FROM silver_rejects)
SELECT reject_day, code, count(*) AS n_rows, count(*) FILTER (len(codes) = 1) AS sole_rows,
       count(DISTINCT nullif(ship_name, '')) AS n_ships, count(*) / max(day_rows) AS day_share
FROM (SELECT *, unnest(codes) AS code FROM coded) GROUP BY reject_day, code"""

REJECT_RECOVERY = f"""
WITH first_rejections AS (
    SELECT DISTINCT ON (ship_name, time_ts) * FROM {_REJECTS_WITH_VALID_KEYS}
    ORDER BY ship_name, time_ts, elt_rejected_at, dq_reason)
SELECT dq_reason, count(*) AS n_reports, count(*) - count(elt_published_at) AS n_lost,
       count(*) FILTER (elt_published_at > elt_rejected_at) AS n_recovered,
       count(*) FILTER (elt_published_at <= elt_rejected_at) AS n_already_stored,
       median((epoch_us(elt_published_at) - epoch_us(elt_rejected_at)) / 3.6e9)
           FILTER (elt_published_at > elt_rejected_at) AS median_hours
FROM first_rejections LEFT JOIN silver_positions USING (ship_name, time_ts) GROUP BY dq_reason"""

REJECT_LAST_KNOWN_FIX = f"""
SELECT r.ship_name, r.time_ts AS reject_ts, n_rejects, s.time_ts AS fix_ts, lat, lon,
       (epoch_us(r.time_ts) - epoch_us(s.time_ts)) / 1e6 AS age_seconds
FROM (SELECT ship_name, time_ts, count(*) AS n_rejects FROM {_REJECTS_WITH_VALID_KEYS} GROUP BY ALL) r
ASOF LEFT JOIN silver_positions s ON r.ship_name = s.ship_name AND r.time_ts >= s.time_ts"""

SHIP_QUALITY_SCORECARD = f"""
WITH checked AS (
    SELECT * REPLACE (coalesce(ship_name, '') AS ship_name) FROM {validate_reports(best("position_feed"))}),
received AS (
    SELECT coalesce(ship_name, '') AS ship_name, count(*) AS raw_rows
    FROM {clean_reports("position_feed")} GROUP BY 1),
hits AS (
    SELECT ship_name, code, count(*) AS n FROM (SELECT ship_name, unnest(codes) AS code FROM checked)
    WHERE NOT regexp_matches(code, '^[sc]og_(missing|out_of_range)$') GROUP BY ALL),
leading_codes AS (SELECT ship_name, first(code ORDER BY n DESC, code) AS top_reason FROM hits GROUP BY ALL)
SELECT ship_name, raw_rows, raw_rows - count(*) AS surplus_rows, count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (NOT rejected) AS clean_rows,
       count(*) FILTER (NOT rejected AND sog + cog IS NULL) AS blanked_rows,
       avg(rejected::INT) AS reject_rate, top_reason
FROM checked JOIN received USING (ship_name) LEFT JOIN leading_codes USING (ship_name)
GROUP BY ship_name, raw_rows, top_reason"""

LIMITS_WHAT_IF = f"""
WITH delta AS MATERIALIZED (SELECT *, row_number() OVER () AS report_no FROM {best("position_feed")}),
profiles AS (SELECT profile_name, {LIMITS_WITH_DEFAULTS} FROM quality_limits),
trials AS (
    SELECT t.*, b.rejected AS was_rejected
    FROM {validate_reports("delta", "profiles")} t JOIN {validate_reports("delta")} b USING (report_no))
SELECT profile_name, count(*) FILTER (NOT rejected) AS clean_rows,
       count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (NOT rejected AND sog + cog IS NULL) AS blanked_rows,
       count(*) FILTER (rejected > was_rejected) AS newly_rejected,
       count(*) FILTER (rejected < was_rejected) AS newly_clean
FROM quality_limits LEFT JOIN trials USING (profile_name) GROUP BY profile_name"""

DUPLICATE_CONFLICTS = f"""
SELECT raw_name AS ship_name, time, count(*) AS n_rows, count(DISTINCT [lat, lon, sog, cog]) AS n_versions,
       concat_ws(';', if(count(DISTINCT lat) > 1, 'lat', NULL), if(count(DISTINCT lon) > 1, 'lon', NULL),
                      if(count(DISTINCT sog) > 1, 'sog', NULL), if(count(DISTINCT cog) > 1, 'cog', NULL))
           AS conflicting
FROM {clean_reports("position_feed")} WHERE raw_name IS NOT NULL AND time IS NOT NULL
GROUP BY raw_name, time HAVING n_versions > 1"""

# DuckDB lowercases per character, so handle Unicode's two special cases (final sigma, dotted capital I) explicitly.
NAME_VARIANTS = rf"""
WITH spellings AS (
    SELECT ship_name, regexp_replace(rtrim(ship_name, '@'), ' +', ' ', 'g') AS tidy, count(*) AS n_rows
    FROM {clean_reports("position_feed")} WHERE ship_name <> '' GROUP BY ship_name),
folded AS (
    SELECT ship_name, n_rows, nfc_normalize(lower(replace(
        regexp_replace(tidy, '(\pL\pM*)Σ(\pM*(?:[^\pL\pM]|$))', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
    ))) AS folded_name
    FROM spellings)
SELECT ship_name, folded_name, n_rows,
       first_value(ship_name) OVER (PARTITION BY folded_name ORDER BY n_rows DESC, ship_name)
           AS preferred_name
FROM folded QUALIFY count(*) OVER (PARTITION BY folded_name) > 1"""

BATCH_ARRIVAL_REPORT = f"""
WITH history AS MATERIALIZED (
    SELECT *, '-inf'::DOUBLE AS batch_no FROM {placed("position_feed")}
    UNION ALL BY NAME FROM {placed("position_updates")}),
newest AS (SELECT ship_name, batch_no, max(time) AS time FROM history GROUP BY ALL),
kinds AS (
    SELECT batch_no, ship_name, CASE
        WHEN (ship_name <> '' AND {is_valid_time("time")}) IS NOT TRUE THEN 'unusable'
        WHEN EXISTS (FROM history h WHERE h.batch_no < u.batch_no AND h.ship_name = u.ship_name
                     AND h.time = u.time
                     AND [h.lat, h.lon, h.sog, h.cog] IS NOT DISTINCT FROM [u.lat, u.lon, u.sog, u.cog])
            THEN 'repeat'
        WHEN EXISTS (FROM history h WHERE h.batch_no < u.batch_no AND h.ship_name = u.ship_name
                     AND h.time = u.time) THEN 'correction'
        WHEN NOT EXISTS (FROM newest h WHERE h.batch_no < u.batch_no AND h.ship_name = u.ship_name)
            THEN 'new_ship'
        WHEN EXISTS (FROM newest h WHERE h.batch_no < u.batch_no AND h.ship_name = u.ship_name
                     AND h.time > u.time) THEN 'late'
        ELSE 'fresh' END AS kind
    FROM {clean_reports("position_updates")} u)
SELECT batch_no, kind, count(*) AS n_rows, count(DISTINCT nullif(ship_name, '')) AS n_ships
FROM kinds GROUP BY ALL"""

FEED_DRIFT = """
WITH feed AS (FROM position_feed UNPIVOT (x FOR feature IN (lat, lon, sog, cog)) WHERE isfinite(x)),
sides AS (
    SELECT batch_no, feature, x, 1 AS in_feed, 0 AS in_batch, 0 AS missing
    FROM feed, (SELECT DISTINCT batch_no FROM position_updates)
    UNION ALL
    SELECT batch_no, feature, x, 0, (isfinite(x) IS TRUE)::INT, (isfinite(x) IS NOT TRUE)::INT
    FROM position_updates UNPIVOT INCLUDE NULLS (x FOR feature IN (lat, lon, sog, cog))),
shares AS (
    SELECT *, sum(in_feed) OVER up_to / nullif(sum(in_feed) OVER whole, 0)
              - sum(in_batch) OVER up_to / nullif(sum(in_batch) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY batch_no, feature), up_to AS (PARTITION BY batch_no, feature ORDER BY x))
SELECT batch_no, feature, sum(in_feed)::BIGINT AS n_feed, sum(in_batch)::BIGINT AS n_batch,
       max(abs(gap)) AS drift, sum(missing) / sum(missing + in_batch) AS missing_share
FROM shares GROUP BY batch_no, feature"""

REPORTING_GAPS = f"""
SELECT ship_name, lag(time_ts) OVER w AS gap_start, time_ts AS gap_end,
       (epoch_us(time_ts) - epoch_us(lag(time_ts) OVER w)) / 1e6 AS gap_seconds
FROM {placed("position_feed")}
WINDOW w AS (PARTITION BY ship_name ORDER BY time_ts)
QUALIFY gap_seconds > 1800"""
