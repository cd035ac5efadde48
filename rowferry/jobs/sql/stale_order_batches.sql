WITH items AS (
    SELECT key1, item, min(order_no) AS order_no, count(*) OVER (PARTITION BY item) AS batches
    FROM batch_items WHERE item IS NOT NULL GROUP BY key1, item
)
SELECT key1 AS oldcode, min(order_no) AS order_no, count(*) AS item_count,
    count(*) FILTER (t_order_id IS NULL) AS unknown_items,
    count(t_order_id) FILTER (coalesce(f_order_status_id, '3') = '3') AS cancelled_items,
    count(*) FILTER (batches > 1) AS shared_items
FROM items LEFT JOIN t_order ON t_order_id = item
GROUP BY key1 HAVING unknown_items + cancelled_items + shared_items > 0
