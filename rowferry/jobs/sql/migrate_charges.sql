WITH charge_plans AS (
    SELECT t_visit_id, first(b_contract_plans_id ORDER BY visit_payment_priority, t_visit_payment_id) AS plan_id
    FROM t_visit_payment WHERE visit_payment_active = '1' GROUP BY t_visit_id
), usages AS (
    SELECT t_order_id, first(usage_key ORDER BY place) AS usage_key FROM active_drugs GROUP BY t_order_id
), mapped AS (
    SELECT t_order_id AS idr, visit_hn AS hn, date_trunc('second', gregorian_time) AS last_modified,
        line_amount AS sum_price,
        if(f_visit_type_id = '1', (SELECT min(order_no) FROM batch_items WHERE item = t_order_id), NULL) AS order_no,
        coalesce(usage_key, '') AS sp_use,
        (SELECT min(row_code) FROM target_row WHERE target_table = 'drugusage' AND key1 = usage_key AND key1 <> '')
            AS drugusage,
        if(items.code IS NULL, nullif(b_item_id, ''), items.value) AS icode,
        (SELECT value FROM codes WHERE list = 'pttype' AND code = plan_id) AS pttype
    FROM live_orders
    JOIN t_visit USING (t_visit_id)
    LEFT JOIN charge_plans USING (t_visit_id)
    LEFT JOIN usages USING (t_order_id)
    LEFT JOIN codes items ON items.list = 'icode' AND items.code = b_item_id
    WHERE year(order_date_time) IN (2024, 2567) AND t_order_id <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'opitemrece' AND key1 = t_order_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
