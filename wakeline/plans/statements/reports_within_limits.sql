-- Per ship as reported: its rows in any raw table, and those with all four measures in range.
SELECT ship_name,
       count(*) AS n_rows,
       count_if(lat BETWEEN :lat_min AND :lat_max
            AND lon BETWEEN :lon_min AND :lon_max
            AND sog BETWEEN :sog_min AND :sog_max
            AND cog BETWEEN :cog_min AND :cog_max) AS n_within
FROM IDENTIFIER(:reports)
GROUP BY ship_name
