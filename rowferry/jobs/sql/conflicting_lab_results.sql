WITH tests AS (
    SELECT t_order_id, b_item_id, count(*) AS result_rows, count(DISTINCT [result_lab_value]) AS value_count,
        first(result_lab_value ORDER BY record_date_time NULLS LAST, result_lab_value) AS kept_value,
        first(result_lab_value ORDER BY record_date_time DESC NULLS LAST, result_lab_value) AS latest_value
    FROM t_result_lab WHERE t_order_id <> '' AND b_item_id <> '' GROUP BY ALL HAVING value_count > 1
)
SELECT *, EXISTS (
    FROM t_result_lab r
    WHERE r.t_order_id = tests.t_order_id AND r.b_item_id = tests.b_item_id
        AND result_lab_value IS DISTINCT FROM kept_value AND result_lab_normal_flag IN ('LL', 'HH')
) AS critical_lost
FROM tests
