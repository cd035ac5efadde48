SELECT target_table, logged_at::DATE AS log_date, count(*) AS failures,
    count(*) FILTER (contains(message, 'cannot be null')) AS null_failures,
    count(*) FILTER (contains(message, 'Key (')) AS key_failures, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (SELECT DISTINCT * FROM load_error) GROUP BY ALL
