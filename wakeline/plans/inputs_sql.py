"""DuckDB fragments shared by the SQL versions of the jobs. They favour readability over performance."""

REPORT_COLUMNS_SQL = "ship_name, time, lat, lon, sog, cog"
FIX_COLUMNS_SQL = (
    "ship_name, time_ts, lat, lon, sog, cog, rot, acceleration, distance_traveled"
)
REJECT_COLUMNS_SQL = "ship_name, time AS raw_time, lat, lon, sog, cog, dq_reason"
EMPTY_SILVER = "(FROM silver_positions WHERE false)"

DEFAULT_LIMITS = """(
    SELECT -90 AS lat_min, 90 AS lat_max, -180 AS lon_min, 180 AS lon_max,
           0 AS sog_min, 100 AS sog_max, 40 AS max_sog_diff, 0 AS cog_min, 360 AS cog_max)"""
LIMITS_WITH_DEFAULTS = """
    coalesce(nullif(lat_min, 'nan'), -90) AS lat_min, coalesce(nullif(lat_max, 'nan'), 90) AS lat_max,
    coalesce(nullif(lon_min, 'nan'), -180) AS lon_min, coalesce(nullif(lon_max, 'nan'), 180) AS lon_max,
    coalesce(nullif(sog_min, 'nan'), 0) AS sog_min, coalesce(nullif(sog_max, 'nan'), 60) AS sog_max,
    coalesce(nullif(max_sog_diff, 'nan'), 40) AS max_sog_diff,
    coalesce(nullif(cog_min, 'nan'), 0) AS cog_min, coalesce(nullif(cog_max, 'nan'), 360) AS cog_max"""


def trim_name(name: str) -> str:
    """Strip leading and trailing whitespace from a name."""
    whitespace = r"[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+"
    return f"regexp_replace({name}, '^{whitespace}|{whitespace}$', '', 'g')"


def is_valid_time(seconds: str) -> str:
    """Check that a reported time is after the Unix epoch and before the year 10000."""
    return f"({seconds} > 0 AND {seconds} < 253402300800)"


def timestamp(seconds: str) -> str:
    """Convert epoch seconds to the nearest timestamp, or null outside the years 1 to 9999."""
    return f"""CASE WHEN {seconds} >= -62135596800 AND {seconds} < 253402300800
                    THEN make_timestamp(epoch_us(to_timestamp({seconds}))) END"""


def turn(from_angle: str, to_angle: str) -> str:
    """Compute the shortest signed difference between two angles, in degrees."""
    return f"(({to_angle} - {from_angle} + 540) % 360 - 180)"


def miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the haversine distance between two positions, in nautical miles."""
    return f"""(2 * 3440.065::DOUBLE * asin(sqrt(
        pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
          * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"""


def cast_reports_sql(source: str) -> str:
    """Cast report measures to double and replace NaN times with null."""
    return f"""(
    SELECT * REPLACE (nullif(time, 'nan') AS time, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
                      sog::DOUBLE AS sog, cog::DOUBLE AS cog)
    FROM {source})"""


def clean_reports(source: str) -> str:
    """Trim ship names and replace NaN with null, keeping the original name as `raw_name`."""
    return f"""(
    SELECT * REPLACE ({trim_name("ship_name")} AS ship_name,
                      nullif(lat, 'nan') AS lat, nullif(lon, 'nan') AS lon,
                      nullif(sog, 'nan') AS sog, nullif(cog, 'nan') AS cog),
           ship_name AS raw_name
    FROM {cast_reports_sql(source)})"""


def placed(source: str) -> str:
    """Select cleaned reports with a non-empty ship name and a valid time, adding the timestamp as `time_ts`."""
    return f"""(
    SELECT *, {timestamp("time")} AS time_ts FROM {clean_reports(source)}
    WHERE ship_name <> '' AND {is_valid_time("time")})"""


def best(source: str) -> str:
    """Deduplicate reports, keeping the most complete row per ship and time."""
    return f"""(
    SELECT DISTINCT ON (ship_name, time) {REPORT_COLUMNS_SQL} FROM {cast_reports_sql(source)}
    ORDER BY ship_name, time, lat IS NULL, lon IS NULL, sog IS NULL, cog IS NULL, lat, lon, sog, cog)"""


def filter_unpublished(source: str, silver: str) -> str:
    """Select reports whose key, as reported, is not in `silver`."""
    return f"""(
    FROM {source} r ANTI JOIN {silver} s
    ON r.ship_name = s.ship_name AND {timestamp("r.time")} = s.time_ts)"""


def with_previous_values(source: str) -> str:
    """Clean reports and add `prev_*` columns with the values from the same ship's previous report."""
    return f"""(
    SELECT *, lag(time) OVER w AS prev_time, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
           lag(sog) OVER w AS prev_sog, lag(cog) OVER w AS prev_cog
    FROM {clean_reports(source)}
    WINDOW w AS (PARTITION BY ship_name ORDER BY time, raw_name, lat, lon, sog, cog))"""


def validate_reports(source: str, limits: str = DEFAULT_LIMITS) -> str:
    """Validate reports per row of `limits`: add `codes`, `dq_reason` and `rejected`, and null invalid `sog`/`cog`."""
    return f"""(
    SELECT * REPLACE (CASE WHEN sog BETWEEN sog_min AND sog_max THEN sog END AS sog,
                      CASE WHEN cog BETWEEN cog_min AND cog_max THEN cog END AS cog),
           coalesce(array_to_string(codes, ';'), '') AS dq_reason,
           NOT list_has_all(['sog_missing', 'sog_out_of_range', 'cog_missing', 'cog_out_of_range'], codes)
               AS rejected
    FROM (
        SELECT *, list_filter([
            CASE WHEN coalesce(ship_name, '') = '' THEN 'ship_name_missing' END,
            CASE WHEN time IS NULL THEN 'time_missing' WHEN time <= 0 THEN 'time_non_positive' END,
            {_range_check_sql("lat")}, {_range_check_sql("lon")},
            CASE WHEN lat = 0 AND lon = 0 THEN 'gps_zero_coordinates' END,
            {_range_check_sql("sog")}, {_range_check_sql("cog")},
            CASE WHEN ship_name <> '' AND time = prev_time THEN 'time_not_increasing' END,
            CASE WHEN ship_name <> '' AND prev_time IS NOT NULL
                  AND nullif(abs(sog - prev_sog), 'nan') > max_sog_diff THEN 'sog_extreme_diff' END,
            CASE WHEN time >= 253402300800 THEN 'time_out_of_range' END
        ], lambda code: code IS NOT NULL) AS codes
        FROM {with_previous_values(source)}, {limits}))"""


def _range_check_sql(measure: str) -> str:
    return f"""CASE WHEN {measure} IS NULL THEN '{measure}_missing'
        WHEN {measure} < {measure}_min OR {measure} > {measure}_max THEN '{measure}_out_of_range' END"""


def lookback(silver: str) -> str:
    """Select each ship's latest published fix, converted to the report schema."""
    return f"""(
    SELECT DISTINCT ON (ship_name) ship_name, epoch_us(time_ts) / 1e6 AS time, lat, lon, sog, cog
    FROM {silver} ORDER BY ship_name, time_ts DESC)"""


def with_lookback(validated: str, silver: str) -> str:
    """Union the lookback rows, flagged by `is_lookback`, with the valid reports that do not share their keys."""
    return f"""(
    SELECT *, true AS is_lookback FROM {lookback(silver)}
    UNION ALL
    SELECT {REPORT_COLUMNS_SQL}, false FROM {validated} ANTI JOIN {lookback(silver)} USING (ship_name, time)
    WHERE NOT rejected)"""


def enriched(validated: str, silver: str) -> str:
    """Add the derived `rot`, `acceleration` and `distance_traveled` columns to the valid reports."""
    return f"""(
    SELECT {REPORT_COLUMNS_SQL}, {turn("lag(cog) OVER w", "cog")} AS rot, sog - lag(sog) OVER w AS acceleration,
           {miles("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")} AS distance_traveled
    FROM {with_lookback(validated, silver)}
    WINDOW w AS (PARTITION BY ship_name ORDER BY time)
    QUALIFY NOT is_lookback)"""


def build_run_ctes(
    prefix: str, delta: str, silver: str = EMPTY_SILVER, limits: str = DEFAULT_LIMITS
) -> str:
    """Build the `<prefix>_checked`, `_enriched`, `_appended` and `_silver` CTEs for a load run."""
    return f"""
    {prefix}_checked AS MATERIALIZED {validate_reports(delta, limits)},
    {prefix}_enriched AS MATERIALIZED {enriched(f"{prefix}_checked", silver)},
    {prefix}_appended AS MATERIALIZED (
        SELECT DISTINCT ON (ship_name, time_ts) {FIX_COLUMNS_SQL}
        FROM (SELECT *, {timestamp("time")} AS time_ts FROM {prefix}_enriched)
        ANTI JOIN {silver} USING (ship_name, time_ts)
        ORDER BY ship_name, time_ts, time),
    {prefix}_silver AS MATERIALIZED (SELECT {FIX_COLUMNS_SQL} FROM {silver} UNION ALL FROM {prefix}_appended)"""


def build_load_ctes(
    prefix: str, source: str, silver: str = EMPTY_SILVER, limits: str = DEFAULT_LIMITS
) -> str:
    """Apply `build_run_ctes` to the deduplicated, unpublished reports in `source`."""
    return build_run_ctes(
        prefix, filter_unpublished(best(source), silver), silver, limits
    )


def build_initial_load_query(source: str, limits: str = DEFAULT_LIMITS) -> str:
    """Build a query for the rows published by loading `source` into an empty target."""
    return f"WITH {build_load_ctes('run', source, limits=limits)} FROM run_appended"


def parse_double(text: str) -> str:
    """Parse text as a double, returning null unless it is a decimal number, scientific notation or infinity."""
    trimmed = rf"regexp_replace({text}, '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g')"
    number_pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{number_pattern}') THEN try_cast({trimmed} AS DOUBLE) END"


LEGS = f"""(
    SELECT *, epoch_us(time_ts) - epoch_us(prev_ts) AS leg_micros,
           {miles("prev_lat", "prev_lon", "lat", "lon")} AS leg_miles,
           leg_miles / (leg_micros / 3.6e9) AS leg_knots
    FROM (
        SELECT *, lag(time_ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
               lag(sog) OVER w AS prev_sog, lag(cog) OVER w AS prev_cog
        FROM silver_positions
        WINDOW w AS (PARTITION BY ship_name ORDER BY time_ts)))"""

BOTH_FEEDS = f"""(
    SELECT 'position_feed' AS table_name, {REPORT_COLUMNS_SQL} FROM position_feed
    UNION ALL
    SELECT 'position_updates', {REPORT_COLUMNS_SQL} FROM position_updates)"""
