WITH checked AS (
    SELECT t_order_id, [
        if(t_visit_id IS NULL, 'visit_required', NULL),
        if(t_visit_id IS NOT NULL AND t_visit_id NOT IN (SELECT t_visit_id FROM t_visit), 'visit_unknown', NULL),
        if(b_item_id IS NULL, 'item_required', NULL),
        if(
            b_item_id IS NOT NULL
                AND NOT EXISTS (FROM code_map WHERE list_name = 'item_name' AND match_value = b_item_id),
            'item_unknown', NULL
        ),
        if(order_date_time IS NULL, 'time_required', NULL),
        if(order_qty IS NULL, 'qty_required', NULL),
        if(order_qty < 0, 'qty_negative', NULL)
    ] AS broken
    FROM t_order
)
SELECT t_order_id, list_aggregate(broken, 'string_agg', ',') AS violations, list_count(broken)::INT AS violation_count
FROM checked WHERE violation_count > 0
