SELECT reason, count(*) AS failures, first(message ORDER BY logged_at, message) AS first_message,
    string_agg(DISTINCT field, ',' ORDER BY field) AS fields,
    list_aggregate(list_sort(list_distinct(list(row_key)))[:5], 'string_agg', ',') AS sample_keys
FROM masked_errors GROUP BY reason
