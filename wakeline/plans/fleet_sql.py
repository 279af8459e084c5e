"""DuckDB SQL equivalents of the stop, voyage and traffic jobs."""

from wakeline.plans.inputs_sql import LEGS, miles

SHIP_STOPS = f"""
WITH marked AS (
    SELECT *, (lag(sog) OVER w < 0.5 AND time_ts - lag(time_ts) OVER w <= INTERVAL 30 MINUTE)
              IS NOT TRUE AS starts
    FROM silver_positions WHERE sog IS NOT NULL
    WINDOW w AS (PARTITION BY ship_name ORDER BY time_ts)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY ship_name ORDER BY time_ts) AS stop_no
    FROM marked WHERE sog < 0.5)
SELECT ship_name, head.time_ts AS start_ts, max(fix.time_ts) AS end_ts, count(*) AS n_fixes,
       head.lat, head.lon, max({miles("head.lat", "head.lon", "fix.lat", "fix.lon")}) AS drift_miles
FROM numbered fix JOIN (FROM numbered WHERE starts) head USING (ship_name, stop_no)
GROUP BY ALL HAVING end_ts - start_ts >= INTERVAL 15 MINUTE"""

VOYAGES = f"""
WITH rests AS (
    SELECT ship_name, lag(time_ts) OVER w AS depart_ts, time_ts AS arrive_ts,
           lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon, lat AS to_lat, lon AS to_lon
    FROM silver_positions WHERE sog < 0.5
    WINDOW w AS (PARTITION BY ship_name ORDER BY time_ts)),
trips AS (
    SELECT *, (epoch_us(arrive_ts) - epoch_us(depart_ts)) / 3.6e9 AS hours,
           {miles("from_lat", "from_lon", "to_lat", "to_lon")} AS direct_miles
    FROM rests WHERE direct_miles > 5 AND direct_miles / hours <= 100)
SELECT t.*, sum(leg_miles) AS tracked_miles, count(*) + 1 AS n_fixes
FROM {LEGS} l ASOF JOIN trips t ON l.ship_name = t.ship_name AND l.time_ts > t.depart_ts
WHERE l.time_ts <= t.arrive_ts GROUP BY ALL"""

ORIGIN_DESTINATION_FLOWS = f"""
SELECT floor(from_lat * 4)::INT AS from_y, floor(from_lon * 4)::INT AS from_x,
       floor(to_lat * 4)::INT AS to_y, floor(to_lon * 4)::INT AS to_x,
       count(*) AS n_voyages, count(DISTINCT ship_name) AS n_ships, median(hours) AS median_hours
FROM ({VOYAGES}) WHERE (from_y, from_x) <> (to_y, to_x) GROUP BY ALL"""

TRAFFIC_DENSITY = """
WITH placed AS (
    SELECT *, floor(lat * 10)::INT AS cell_y, floor(lon * 10)::INT AS cell_x FROM silver_positions),
sectors AS (
    SELECT cell_y, cell_x, floor(cog / 45)::INT % 8 AS sector, count(*) AS n
    FROM placed WHERE sog >= 2 AND cog IS NOT NULL GROUP BY ALL)
FROM (SELECT cell_y, cell_x, count(*) AS n_fixes, count(DISTINCT ship_name) AS n_ships, avg(sog) AS mean_sog
      FROM placed GROUP BY ALL)
LEFT JOIN (SELECT cell_y, cell_x, first(sector ORDER BY n DESC, sector) AS main_sector
           FROM sectors GROUP BY ALL)
USING (cell_y, cell_x)"""

CLOSE_ENCOUNTERS = f"""
WITH positions AS (
    SELECT DISTINCT ON (ship_name, slot) ship_name, floor(epoch_us(time_ts) / 600e6)::BIGINT AS slot, lat, lon
    FROM silver_positions WHERE sog >= 2 ORDER BY ship_name, slot, time_ts),
meetings AS (
    SELECT a.ship_name AS ship_a, b.ship_name AS ship_b, slot,
           {miles("a.lat", "a.lon", "b.lat", "b.lon")} AS apart
    FROM positions a JOIN positions b USING (slot) WHERE a.ship_name < b.ship_name AND apart <= 0.5)
SELECT ship_a, ship_b, make_timestamp(min(slot) * 600000000) AS first_slot, count(*) AS n_slots,
       min(apart) AS closest_miles
FROM (SELECT *, slot - row_number() OVER (PARTITION BY ship_a, ship_b ORDER BY slot) AS run FROM meetings)
GROUP BY ship_a, ship_b, run"""
