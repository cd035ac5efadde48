WITH mapped AS (
    SELECT t_order_id AS hos_guid,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'xray_head'), 0)
            + row_number() OVER (ORDER BY order_date_time, t_order_id) AS xray_order_number,
        if(items.code IS NULL, b_item_id, items.value) AS icode,
        if(departments.code IS NULL, '999', departments.value) AS department,
        if(regexp_replace(login, (FROM white_space), '', 'g') <> '', login, 'unknown') AS order_staff,
        order_date_time::DATE AS order_date, order_price AS total_price, 'N' AS confirm_all
    FROM live_orders
    LEFT JOIN codes items ON items.list = 'icode' AND items.code = b_item_id
    LEFT JOIN codes departments ON departments.list = 'depcode' AND departments.code = order_service_point
    LEFT JOIN logins ON staff_id = order_staff_order
    WHERE year(order_date_time) = 2024 AND item_group = '3' AND t_order_id <> ''
        AND regexp_replace(b_item_id, (FROM white_space), '', 'g') <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'xray_head' AND key1 = t_order_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
