"""DuckDB SQL equivalents of the end-to-end load jobs."""

from wakeline.plans.inputs_sql import (
    BOTH_FEEDS,
    LIMITS_WITH_DEFAULTS,
    REJECT_COLUMNS_SQL,
    best,
    build_initial_load_query,
    build_load_ctes,
    parse_double,
    build_run_ctes,
    timestamp,
    trim_name,
)


def _run_counts_sql(cte_prefix: str) -> str:
    return f"""
    (SELECT count(*) FROM {cte_prefix}_checked) AS delta_rows,
    (SELECT count(*) FROM {cte_prefix}_checked WHERE NOT rejected) AS clean_rows,
    (SELECT count(*) FROM {cte_prefix}_checked WHERE rejected) AS rejected_rows,
    (SELECT count(*) FROM {cte_prefix}_enriched) AS published_rows,
    (SELECT count(*) FROM {cte_prefix}_appended) AS appended_rows"""


def _run_audit_sql(run_no: int) -> str:
    return f"""
    SELECT {run_no} AS run_no, {_run_counts_sql(f"run{run_no}")},
           (SELECT count(*) FROM run{run_no}_silver) AS target_rows,
           (SELECT count(*) FROM (
               SELECT 1 FROM run{run_no}_silver GROUP BY ship_name, time_ts HAVING count(*) > 1)
           ) AS duplicate_keys"""


def _with_received_struct(source: str) -> str:
    return f"(SELECT *, struct_pack(ship_name, time, lat, lon, sog, cog) AS received FROM {best(source)})"


def _run_ctes_skipping_known_rejects(run_no: int) -> str:
    prev_silver_cte = f"run{run_no - 1}_silver"
    known_rejects_sql = " UNION ALL ".join(
        f"SELECT received FROM run{prev_run_no}_checked WHERE rejected"
        for prev_run_no in range(1, run_no)
    )
    delta_sql = f"""(
        FROM {_with_received_struct("position_updates")} r
        ANTI JOIN {prev_silver_cte} s ON {trim_name("r.ship_name")} = s.ship_name AND {timestamp("r.time")} = s.time_ts
        ANTI JOIN ({known_rejects_sql}) q ON r.received IS NOT DISTINCT FROM q.received)"""
    return build_run_ctes(f"run{run_no}", delta_sql, prev_silver_cte)


_RUNBOOK_AUDIT = f"""(
    SELECT *, (sum(rejected_rows) OVER (ORDER BY run_no))::BIGINT AS reject_table_rows
    FROM ({_run_audit_sql(1)} UNION ALL {_run_audit_sql(2)} UNION ALL {_run_audit_sql(3)}))"""

FULL_LOAD = build_initial_load_query("position_feed")

FULL_LOAD_REJECTS = f"""
WITH {build_load_ctes("run", "position_feed")}
SELECT {REJECT_COLUMNS_SQL} FROM run_checked WHERE rejected"""

FULL_REFRESH = build_initial_load_query(BOTH_FEEDS)

TEXT_FEED_LOAD = build_initial_load_query(f"""(
    SELECT ship_name, {parse_double("time")} AS time, {parse_double("lat")} AS lat, {parse_double("lon")} AS lon,
           {parse_double("sog")} AS sog, {parse_double("cog")} AS cog
    FROM position_text)""")

CONFIGURED_LOAD = build_initial_load_query(
    "position_updates",
    f"""(SELECT {LIMITS_WITH_DEFAULTS}
         FROM (SELECT 'merchant' AS profile_name) LEFT JOIN quality_limits USING (profile_name))""",
)

INCREMENTAL_LOAD = f"WITH {build_load_ctes('run', 'position_feed', 'silver_positions')} FROM run_appended"

RUN_SUMMARY = f"""
WITH {build_load_ctes("run", "position_feed", "silver_positions")}
SELECT 1 AS run_no, {_run_counts_sql("run")}"""

SOURCE_OVERRIDE = f"""
WITH {build_load_ctes("run", "position_updates")}
SELECT * EXCLUDE (appended_rows) FROM (SELECT {_run_counts_sql("run")})"""

LOAD_RUNBOOK = f"""
WITH {build_load_ctes("run1", "position_feed")},
     {build_load_ctes("run2", "position_updates", "run1_silver")},
     {build_load_ctes("run3", "position_updates", "run2_silver")}
SELECT run_no, delta_rows, clean_rows, rejected_rows, published_rows,
       target_rows, reject_table_rows, duplicate_keys
FROM {_RUNBOOK_AUDIT}"""

IDEMPOTENT_RERUN = f"""
WITH {build_run_ctes("run1", _with_received_struct("position_feed"))}, {_run_ctes_skipping_known_rejects(2)}, {_run_ctes_skipping_known_rejects(3)}
SELECT run_no, delta_rows, rejected_rows, appended_rows, target_rows, reject_table_rows
FROM {_RUNBOOK_AUDIT}"""

ATOMIC_PUBLISH = f"""
WITH {build_load_ctes("run", "position_updates", "silver_positions")}
SELECT 'silver' AS table_name, count(*) AS n_rows, count(DISTINCT ship_name) AS n_ships FROM run_appended
UNION ALL
SELECT 'rejects', count(*), count(DISTINCT ship_name) FROM run_checked WHERE rejected"""

ATOMIC_PUBLISH_RESTART = f"""
WITH {build_load_ctes("run", "position_updates", "silver_positions")},
untouched AS (
    SELECT 'silver' AS table_name, count(*) AS n_rows, count(DISTINCT ship_name) AS n_ships
    FROM silver_positions
    UNION ALL
    SELECT 'rejects', count(*), count(DISTINCT ship_name) FROM silver_rejects)
SELECT unnest(['before', 'stopped']) AS stage, * FROM untouched
UNION ALL
SELECT 'restarted', 'silver', count(*), count(DISTINCT ship_name) FROM run_silver
UNION ALL
SELECT 'restarted', 'rejects', count(*), count(DISTINCT ship_name)
FROM (SELECT ship_name FROM silver_rejects UNION ALL SELECT ship_name FROM run_checked WHERE rejected)"""

GENERIC_FEED_LOAD = """
WITH best AS (
    SELECT DISTINCT ON (user_id, ts) * FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    ORDER BY user_id, ts, value IS NULL, event_type IS NULL, event_id, value, event_type),
clean AS (
    SELECT user_id, ts, event_id, event_type,
           CASE WHEN isfinite(value) AND value >= 0 THEN value END AS value
    FROM best)
SELECT *, value - lag(value) OVER w AS value_change,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS gap_seconds
FROM clean
WINDOW w AS (PARTITION BY user_id ORDER BY ts)"""


def _table_review_sql(
    run_no: int, lookback_relation: str, table: str, relation: str, columns: list[str]
) -> str:
    """Build the audit and profiling query for a table. `columns[0]` must be its numeric time column."""
    return f"""
    SELECT {run_no} AS run_no, '{table}' AS table_name, column_name,
           (SELECT count(DISTINCT ship_name) FROM {lookback_relation}) AS lookback_rows,
           (SELECT count(*) FROM {relation}) AS n_rows,
           (SELECT count(*) FROM (SELECT 1 FROM {relation} GROUP BY ship_name, {columns[0]} HAVING count(*) > 1))
               AS duplicate_keys,
           count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS max_value
    FROM (SELECT column_name, if(isfinite(value), value, NULL) AS x
          FROM (FROM {relation} UNION ALL BY NAME SELECT '' AS ship_name)
          UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(columns)})))
    GROUP BY column_name"""


def _run_review_sql(run_no: int, lookback_relation: str) -> str:
    measures = ["lat", "lon", "sog", "cog"]
    silver_sql = f"(SELECT * REPLACE (epoch_us(time_ts) / 1e6 AS time_ts) FROM run{run_no}_silver)"
    validated_sql = " UNION ALL ".join(
        f"FROM run{i}_checked" for i in range(1, run_no + 1)
    )
    rejects_sql = f"(SELECT {REJECT_COLUMNS_SQL} FROM ({validated_sql}) WHERE rejected)"
    return f"""
    {_table_review_sql(run_no, lookback_relation, "silver", silver_sql, ["time_ts", *measures, "rot", "acceleration", "distance_traveled"])}
    UNION ALL
    {_table_review_sql(run_no, lookback_relation, "rejects", rejects_sql, ["raw_time", *measures])}"""


LOADED_TARGET_REVIEW = f"""
WITH {build_load_ctes("run1", "position_feed")}, {build_load_ctes("run2", "position_updates", "run1_silver")}
{_run_review_sql(1, "(FROM run1_silver WHERE false)")} UNION ALL {_run_review_sql(2, "run1_silver")}"""
