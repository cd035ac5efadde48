WITH reports AS (
    SELECT t_order_id, t_visit_id, bool_or(result_lab_value IS NOT NULL) AS reported,
        max(record_date_time) AS reported_at, min(user_record_id) AS reporter
    FROM t_result_lab GROUP BY ALL
), mapped AS (
    SELECT t_order_id AS hos_guid,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'lab_head'), 0)
            + row_number() OVER (ORDER BY order_verify_date_time, t_order_id) AS lab_order_number,
        order_verify_date_time::DATE AS order_date, visit_hn AS hn,
        (SELECT value FROM codes WHERE list = 'doctor' AND code = order_staff_order) AS doctor_code,
        (SELECT value FROM codes WHERE list = 'depcode' AND code = order_service_point) AS department,
        (SELECT value FROM codes WHERE list = 'item_lab_type' AND code = b_item_id) AS lab_items_group_code,
        list_min(lab_numbers) AS lab_order_number_guid,
        if(reported, 'Y', 'N') AS confirm_report, if(reported, 2, 1) AS lab_perform_status_id,
        reported_at::DATE AS report_date, strftime(reported_at, '%H:%M:%S') AS report_time,
        (SELECT login FROM logins WHERE staff_id = reporter) AS approve_staff
    FROM live_orders JOIN t_visit USING (t_visit_id) LEFT JOIN reports USING (t_order_id, t_visit_id)
    WHERE year(order_date_time) = 2024 AND item_group = '2' AND t_order_id <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'lab_head' AND key1 = t_order_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
