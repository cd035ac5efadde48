SELECT target_table, key1, key2, if(target_table = 'lab_order_service', order_no, NULL) AS parent_no,
    count(*) AS copies, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    sum(amount) - max(amount) AS excess_amount
FROM target_row WHERE key1 IS NOT NULL OR parent_no IS NOT NULL GROUP BY ALL HAVING copies > 1
