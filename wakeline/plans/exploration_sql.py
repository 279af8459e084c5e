"""DuckDB SQL equivalents of the exact preview, distribution and outlier jobs."""

from wakeline.plans.inputs_sql import BOTH_FEEDS, REPORT_COLUMNS_SQL

_WIDENED_COLUMNS = "ship_name, time, lat::DOUBLE AS lat, lon::DOUBLE AS lon, sog::DOUBLE AS sog, cog::DOUBLE AS cog"
_FINITE_FEEDS = f"""(
    SELECT table_name, ship_name, if(isfinite(time), time, NULL) AS time,
           if(isfinite(lat), lat::DOUBLE, NULL) AS lat, if(isfinite(lon), lon::DOUBLE, NULL) AS lon,
           if(isfinite(sog), sog::DOUBLE, NULL) AS sog, if(isfinite(cog), cog::DOUBLE, NULL) AS cog
    FROM {BOTH_FEEDS})"""


def _odd(column: str, k: float = 1.5) -> str:
    q1, q3 = (
        f"quantile_cont({column}, {quantile}) OVER ship" for quantile in (0.25, 0.75)
    )
    margin = f"{k} * ({q3} - {q1})"
    return f"coalesce({column} < {q1} - {margin} OR {column} > {q3} + {margin}, false) AS {column}_odd"


LATEST_ROWS = f"""
WITH everything AS (
    SELECT table_name, {_WIDENED_COLUMNS} FROM {BOTH_FEEDS}
    UNION ALL BY NAME
    SELECT 'silver_positions' AS table_name, *, epoch_us(time_ts) / 1e6 AS time,
           elt_published_at AS written_at
    FROM silver_positions
    UNION ALL BY NAME
    SELECT 'silver_rejects' AS table_name, *, raw_time AS time, elt_rejected_at AS written_at
    FROM silver_rejects)
SELECT table_name,
       (row_number() OVER (
           PARTITION BY table_name
           ORDER BY elt_rejected_at DESC, if(elt_rejected_at IS NULL, time, NULL) DESC NULLS LAST,
                    {REPORT_COLUMNS_SQL}, rot, acceleration, distance_traveled, dq_reason, written_at))::INT AS place,
       {REPORT_COLUMNS_SQL}, rot, acceleration, distance_traveled, dq_reason, written_at
FROM everything QUALIFY place <= 10"""

FILTER_SHIPS = f"SELECT {_WIDENED_COLUMNS} FROM position_feed WHERE ship_name IN (FROM watched_ships)"

TRACK_ORDER = f"""
SELECT row_no, row_number() OVER (PARTITION BY ship_name ORDER BY row_no) AS ship_seq, {_WIDENED_COLUMNS}
FROM (SELECT *, row_number() OVER (ORDER BY {REPORT_COLUMNS_SQL}) AS row_no FROM position_feed)"""

DESCRIBE_COLUMNS = f"""
WITH published AS (
    SELECT * REPLACE (epoch_us(time_ts) / 1e6 AS time_ts,
                      epoch_us(elt_published_at) / 1e6 AS elt_published_at)
    FROM silver_positions),
numbers AS (
    SELECT table_name, column_name, x
    FROM (FROM {_FINITE_FEEDS}
          UNION ALL BY NAME SELECT unnest(['position_feed', 'position_updates']) AS table_name)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (time, lat, lon, sog, cog))
    UNION ALL
    SELECT 'silver_positions', column_name, x
    FROM (FROM published UNION ALL BY NAME SELECT '' AS ship_name)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        time_ts, lat, lon, sog, cog, rot, acceleration, distance_traveled, elt_published_at)))
SELECT table_name, column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM numbers GROUP BY ALL"""

BOXPLOT_STATS = f"""
WITH numbers AS (FROM {_FINITE_FEEDS} UNPIVOT (x FOR feature IN (lat, lon, sog, cog))),
boxes AS (
    SELECT table_name, ship_name, feature, count(*) AS n_values, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM numbers GROUP BY ALL)
SELECT table_name, ship_name, feature, n_values, q1, q2, q3,
       least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM numbers JOIN boxes USING (table_name, ship_name, feature)
GROUP BY table_name, ship_name, feature, n_values, q1, q2, q3"""

FEATURE_DIFFS = f"""
SELECT * EXCLUDE (time_diff_sec), abs(lat_diff) AS lat_diff_abs, abs(lon_diff) AS lon_diff_abs,
       abs(sog_diff) AS sog_diff_abs, abs(cog_diff) AS cog_diff_abs, time_diff_sec
FROM (
    SELECT *, lat - lag(lat) OVER w AS lat_diff, lon - lag(lon) OVER w AS lon_diff,
           sog - lag(sog) OVER w AS sog_diff, cog - lag(cog) OVER w AS cog_diff,
           time - lag(time) OVER w AS time_diff_sec
    FROM {_FINITE_FEEDS} WHERE ship_name IS NOT NULL
    WINDOW w AS (PARTITION BY table_name, ship_name ORDER BY time, lat, lon, sog, cog))"""

IQR_ANOMALIES = f"""
SELECT * EXCLUDE (lat_diff_abs, lon_diff_abs, sog_diff_abs, cog_diff_abs),
       {_odd("lat_diff_abs")}, {_odd("lon_diff_abs")}, {_odd("sog_diff_abs")}, {_odd("cog_diff_abs")},
       {_odd("time_diff_sec")}
FROM ({FEATURE_DIFFS})
WINDOW ship AS (PARTITION BY table_name, ship_name)
QUALIFY lat_diff_abs_odd OR lon_diff_abs_odd OR sog_diff_abs_odd OR cog_diff_abs_odd OR time_diff_sec_odd"""

IQR_FENCES = """
WITH numbers AS (
    FROM silver_positions UNPIVOT (x FOR feature IN (sog, rot, acceleration, distance_traveled))),
quartiles AS (
    SELECT ship_name, feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM numbers GROUP BY ALL)
SELECT ship_name, time_ts, feature, x AS feature_value, if(x < q1, 'low', 'high') AS side, q1, q3
FROM numbers JOIN quartiles USING (ship_name, feature)
WHERE q1 - 1.5 * (q3 - q1) - x > 1e-9 OR x - (q3 + 1.5 * (q3 - q1)) > 1e-9"""

WATCHLIST_EXPLORATION = f"""
WITH flags AS (
    SELECT table_name, ship_name, {_odd("sog_diff_abs", 3)}, {_odd("cog_diff_abs", 3)}, {_odd("time_diff_sec", 3)}
    FROM ({FEATURE_DIFFS}) WINDOW ship AS (PARTITION BY table_name, ship_name))
SELECT boxes.*, count(*) FILTER (if(feature = 'sog', sog_diff_abs_odd, cog_diff_abs_odd)) AS n_odd_steps,
       count(*) FILTER (time_diff_sec_odd) AS n_odd_gaps,
       count(*) FILTER (sog_diff_abs_odd OR cog_diff_abs_odd OR time_diff_sec_odd) AS n_odd_rows
FROM ({BOXPLOT_STATS}) boxes JOIN flags USING (table_name, ship_name)
WHERE feature IN ('sog', 'cog') AND ship_name IN (FROM watched_ships)
GROUP BY ALL"""
