-- Per ship of a batch: its rows there, and what the published table already holds of it.
WITH arriving AS (
    SELECT ship_name, count(*) AS batch_rows
    FROM IDENTIFIER(:batch)
    GROUP BY ship_name
),
stored AS (
    SELECT ship_name, count(*) AS stored_rows, max(time_ts) AS last_stored_ts
    FROM IDENTIFIER(:published)
    GROUP BY ship_name
)
SELECT ship_name, batch_rows, coalesce(stored_rows, 0) AS stored_rows, last_stored_ts
FROM arriving LEFT JOIN stored USING (ship_name)
