"""DuckDB SQL equivalent of motion anomaly scoring, the only model with a closed-form solution."""

# The covariance matrix is [[a, b, c], [b, d, e], [c, e, f]], inverted here using the cofactor method.
MOTION_ANOMALY_SCORES = """
WITH centred AS (
    SELECT ship_name, time_ts, sog - avg(sog) OVER ship AS x, rot - avg(rot) OVER ship AS y,
           acceleration - avg(acceleration) OVER ship AS z
    FROM silver_positions WHERE sog + rot + acceleration IS NOT NULL
    WINDOW ship AS (PARTITION BY ship_name)),
models AS (
    SELECT ship_name, avg(x * x) + 0.01 AS a, avg(x * y) AS b, avg(x * z) AS c,
           avg(y * y) + 0.01 AS d, avg(y * z) AS e, avg(z * z) + 0.01 AS f
    FROM centred GROUP BY ship_name HAVING count(*) >= 20)
SELECT ship_name, time_ts,
       (x * x * (d * f - e * e) + y * y * (a * f - c * c) + z * z * (a * d - b * b)
        + 2 * (x * y * (c * e - b * f) + x * z * (b * e - c * d) + y * z * (b * c - a * e)))
       / (a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d)) AS score,
       score > 16.27 AS unusual
FROM centred JOIN models USING (ship_name)"""
