WITH attempts AS (
    SELECT run_id, target_table, min(logged_at) AS failed_at,
        row_number() OVER (PARTITION BY target_table, row_key ORDER BY failed_at, run_id) AS attempt
    FROM load_error WHERE row_key <> '' GROUP BY run_id, target_table, row_key
)
SELECT run_id, target_table, min(failed_at) AS first_at, count(*) FILTER (attempt = 1) AS new_rows,
    count(*) FILTER (attempt > 1) AS repeated_rows
FROM attempts GROUP BY ALL
