SELECT target_table, count(*) AS row_count, sum((year(row_date) = 2024)::INT)::BIGINT AS rows_in_range,
    max(row_date) AS last_date, coalesce(max(row_id), 0) + 1 AS next_row_id,
    coalesce(max(order_no), 0) + 1 AS next_order_no,
    if(
        target_table IN ('drugusage', 'rcpt_print'),
        printf('%07d', coalesce(max(try_cast(row_code AS BIGINT)) FILTER (row_code SIMILAR TO '\d{1,18}'), 0) + 1),
        NULL
    ) AS next_code
FROM target_row GROUP BY target_table
