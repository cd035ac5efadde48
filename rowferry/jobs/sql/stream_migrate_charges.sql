SELECT t_order_id AS idr, gregorian_time::DATE AS rxdate, if(f_visit_type_id = '1', NULL, vn) AS vn, an,
    line_amount AS sum_price, (SELECT value FROM codes WHERE list = 'income' AND code = b_item_id) AS income,
    (SELECT login FROM logins WHERE staff_id = order_staff_order) AS staff
FROM live_orders JOIN visits USING (t_visit_id)
WHERE t_order_id <> '' AND NOT EXISTS (FROM target_row WHERE target_table = 'opitemrece' AND key1 = t_order_id)
