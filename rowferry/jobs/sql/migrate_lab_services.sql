WITH typed AS (
    SELECT t_order_id, t_visit_id, order_price,
        if(o.b_item_id = r.b_item_id OR coalesce(value, '') = '', 'ITEM', 'PROFILE') AS lab_order_type,
        if(lab_order_type = 'ITEM', r.b_item_id, value) AS source_code
    FROM t_result_lab r
    JOIN live_orders o USING (t_order_id, t_visit_id)
    JOIN t_visit USING (t_visit_id)
    LEFT JOIN codes ON list = 'lab_set' AND code = o.b_item_id
    WHERE year(order_date_time) = 2024
), keyed AS (
    SELECT *, (SELECT value FROM codes WHERE list = 'lab_items' AND code = source_code) AS lab_code,
        (SELECT min(row_id) FROM target_row WHERE target_table = 'lab_head' AND key1 = t_order_id) AS lab_order_number
    FROM typed
), chosen AS (
    SELECT DISTINCT ON (t_order_id, lab_code, if(lab_code IS NULL, source_code, NULL)) * FROM keyed
    WHERE lab_order_number IS NOT NULL AND NOT EXISTS (
        FROM target_row
        WHERE target_table = 'lab_order_service' AND order_no = lab_order_number AND key1 IS NOT DISTINCT FROM lab_code
    )
    ORDER BY source_code, lab_order_type
), mapped AS (
    SELECT t_order_id, source_code,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'lab_order_service'), 0)
            + row_number() OVER (ORDER BY t_visit_id, t_order_id, source_code) AS lab_order_service_id,
        lab_order_number, lab_order_type, lab_code, order_price AS price
    FROM chosen
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
