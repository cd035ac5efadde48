WITH new_batches AS (
    SELECT *, coalesce((SELECT last_order_no FROM marks WHERE target_table = 'ipt_order_no'), 0)
        + row_number() OVER (ORDER BY first_order_id) AS new_no
    FROM order_batches
    WHERE year(order_date_time) = 2024
        AND NOT EXISTS (FROM target_row WHERE target_table = 'ipt_order_no' AND key1 = order_ids)
), listed AS (
    SELECT item, min(order_no) AS old_no FROM batch_items GROUP BY item
), loaded_wards AS (
    SELECT key1 AS admission, min(row_code) AS old_ward FROM target_row WHERE target_table = 'ipt' GROUP BY key1
)
SELECT t_order_id AS idr, coalesce(old_no, new_no) AS order_no, old_no IS NULL AND new_no IS NOT NULL AS batch_new,
    CASE
        WHEN admission IS NOT NULL THEN old_ward
        WHEN year(visit_begin_admit_date_time) = 2024
            THEN (SELECT value FROM codes WHERE list = 'ward' AND code = b_visit_ward_id)
    END AS ward
FROM live_orders o
JOIN t_visit v ON v.t_visit_id = o.t_visit_id AND f_visit_type_id = '1'
LEFT JOIN new_batches b ON b.t_visit_id = o.t_visit_id AND b.order_date_time = o.order_date_time
    AND b.order_type IS NOT DISTINCT FROM o.order_type
LEFT JOIN listed ON item = t_order_id
LEFT JOIN loaded_wards ON admission = o.t_visit_id
WHERE year(o.order_date_time) = 2024 AND t_order_id <> ''
    AND NOT EXISTS (FROM target_row WHERE target_table = 'opitemrece' AND key1 = t_order_id)
