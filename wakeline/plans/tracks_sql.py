"""DuckDB SQL equivalents of the per-ship track analytics."""

from wakeline.plans.inputs_sql import LEGS, miles, turn


def _nearest_readings_sql(field: str) -> str:
    reading = f"if({field} IS NULL, NULL, {{'us': epoch_us(time_ts), 'x': {field}}})"
    return f"""last_value({reading} IGNORE NULLS) OVER behind AS {field}_a,
               first_value({reading} IGNORE NULLS) OVER ahead AS {field}_b"""


def _interpolation_fraction_sql(field: str) -> str:
    return f"""if(us - {field}_a.us <= 1800e6 AND {field}_b.us - us <= 1800e6,
                  (us - {field}_a.us) / ({field}_b.us - {field}_a.us), NULL)"""


POSITION_JUMPS = f"""
WITH moves AS (
    SELECT *, leg_miles > 1 AND leg_knots > 100 AS impossible,
           lead(leg_miles > 1 AND leg_knots > 100) OVER w AS next_impossible,
           {miles("prev_lat", "prev_lon", "lead(lat) OVER w", "lead(lon) OVER w")} AS direct_miles,
           (leg_micros + lead(leg_micros) OVER w) / 3.6e9 AS direct_hours
    FROM {LEGS} WINDOW w AS (PARTITION BY ship_name ORDER BY time_ts))
SELECT ship_name, time_ts, lat, lon, leg_knots AS implied_knots,
       (next_impossible AND (direct_miles <= 1 OR direct_miles / direct_hours <= 100)) IS TRUE AS lone_spike
FROM moves WHERE impossible"""

FROZEN_POSITION_RUNS = """
SELECT ship_name, min(time_ts) AS start_ts, max(time_ts) AS end_ts, count(*) AS n_fixes, lat, lon,
       max(sog) AS max_sog
FROM (
    SELECT *, row_number() OVER (PARTITION BY ship_name ORDER BY time_ts)
              - row_number() OVER (PARTITION BY ship_name, lat, lon ORDER BY time_ts) AS run
    FROM silver_positions)
GROUP BY ship_name, lat, lon, run HAVING n_fixes >= 3 AND max_sog >= 2"""

SENSOR_AGREEMENT = f"""
WITH kept AS (
    SELECT *, degrees(atan2(
        sin(radians(lon - prev_lon)) * cos(radians(lat)),
        cos(radians(prev_lat)) * sin(radians(lat))
            - sin(radians(prev_lat)) * cos(radians(lat)) * cos(radians(lon - prev_lon)))) AS bearing
    FROM {LEGS} WHERE leg_micros <= 1800e6 AND leg_knots <= 100 AND sog >= 2)
SELECT ship_name, count(*) AS n_legs, median(abs(leg_knots - sog)) AS speed_error,
       count(cog) FILTER (leg_miles >= 0.05) AS n_course_legs,
       median(abs({turn("bearing", "cog")})) FILTER (leg_miles >= 0.05) AS course_error
FROM kept GROUP BY ship_name"""

SHIP_DAILY_SUMMARY = """
SELECT CASE WHEN ship_name IS NULL THEN if(fix_day IS NULL, 'fleet', 'day')
            ELSE if(fix_day IS NULL, 'ship', 'ship_day') END AS level,
       ship_name, fix_day, count(*) AS n_fixes, count(DISTINCT ship_name) AS n_ships,
       coalesce(sum(distance_traveled), 0) AS miles, coalesce(sum(abs(rot)), 0) AS degrees_turned,
       avg(sog) AS mean_sog, max(sog) AS max_sog, max(abs(acceleration)) AS max_speed_change
FROM (SELECT *, time_ts::DATE AS fix_day FROM silver_positions)
GROUP BY CUBE (ship_name, fix_day) HAVING count(*) > 0"""

RUNNING_TRACK_METRICS = """
SELECT ship_name, time_ts,
       sum(coalesce(distance_traveled, 0)) OVER (PARTITION BY ship_name ORDER BY time_ts) AS odometer_miles,
       count(*) OVER past_hour AS hour_fixes, avg(sog) OVER past_hour AS hour_mean_sog,
       max(sog) OVER past_hour AS hour_max_sog
FROM silver_positions
WINDOW past_hour AS (PARTITION BY ship_name ORDER BY epoch_us(time_ts) RANGE 3599999999 PRECEDING)"""

SHARPEST_TURNS = f"""
WITH turns AS (
    SELECT ship_name, time_ts, {turn("prev_cog", "cog")} * 60e6 / leg_micros AS degrees_per_minute,
           (sog - prev_sog) * 60e6 / leg_micros AS knots_per_minute
    FROM {LEGS} WHERE leg_micros <= 600e6 AND sog >= 2 AND prev_sog >= 2 AND cog + prev_cog IS NOT NULL)
SELECT ship_name,
       (row_number() OVER (PARTITION BY ship_name ORDER BY abs(degrees_per_minute) DESC, time_ts))::INT
           AS place,
       time_ts, degrees_per_minute, knots_per_minute
FROM turns QUALIFY place <= 5"""

SPEED_BAND_HOURS = f"""
SELECT ship_name, (5 * floor(prev_sog / 5))::INT AS band_from, count(*) AS n_fixes,
       sum(leg_micros) / 3.6e9 AS hours,
       sum(leg_micros) / sum(sum(leg_micros)) OVER (PARTITION BY ship_name) AS time_share
FROM {LEGS} WHERE leg_micros <= 1800e6 GROUP BY ship_name, band_from"""

FILL_MISSING_MOTION = f"""
WITH bracketed AS (
    SELECT *, epoch_us(time_ts) AS us, {_nearest_readings_sql("sog")}, {_nearest_readings_sql("cog")} FROM silver_positions
    WINDOW behind AS (PARTITION BY ship_name ORDER BY time_ts ROWS UNBOUNDED PRECEDING),
           ahead AS (PARTITION BY ship_name ORDER BY time_ts
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
estimated AS (
    SELECT *, if(sog IS NULL, sog_a.x + (sog_b.x - sog_a.x) * {_interpolation_fraction_sql("sog")}, NULL) AS new_sog,
           if(cog IS NULL, (cog_a.x + {turn("cog_a.x", "cog_b.x")} * {_interpolation_fraction_sql("cog")} + 360) % 360, NULL)
               AS new_cog
    FROM bracketed WHERE sog IS NULL OR cog IS NULL)
SELECT ship_name, time_ts, coalesce(sog, new_sog) AS sog, coalesce(cog, new_cog) AS cog,
       new_sog IS NOT NULL AS sog_filled, new_cog IS NOT NULL AS cog_filled
FROM estimated"""

TRACK_RESAMPLE = f"""
WITH ticks AS (
    SELECT *, 600000000 * unnest(range(floor(epoch_us(prev_ts) / 600e6)::BIGINT + 1,
                                       ceil(epoch_us(time_ts) / 600e6)::BIGINT)) AS tick
    FROM {LEGS} WHERE leg_micros <= 1800e6)
SELECT ship_name, make_timestamp(tick) AS grid_ts, prev_lat + (lat - prev_lat) * progress AS lat,
       (prev_lon + {turn("prev_lon", "lon")} * progress + 540) % 360 - 180 AS lon
FROM (SELECT *, (tick - epoch_us(prev_ts)) / leg_micros AS progress FROM ticks)
UNION ALL
SELECT ship_name, time_ts, lat, if(lon = 180, -180, lon) FROM silver_positions
WHERE time_ts = time_bucket(INTERVAL 10 MINUTE, time_ts)"""

FLEET_SNAPSHOTS = """
SELECT DISTINCT ON (ship_name, snapshot_ts) ship_name, snapshot_ts, time_ts AS fix_ts, lat, lon, sog, cog
FROM (SELECT *, date_trunc('hour', time_ts) + to_hours(unnest(range(7))) AS snapshot_ts FROM silver_positions)
WHERE time_ts <= snapshot_ts AND snapshot_ts < time_ts + INTERVAL 6 HOUR
ORDER BY ship_name, snapshot_ts, time_ts DESC"""
