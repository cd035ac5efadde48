WITH unloaded AS (
    SELECT *, (SELECT value FROM codes WHERE list = 'doctor' AND code = order_staff_order) AS doctor FROM live_orders
    WHERE NOT EXISTS (FROM target_row WHERE target_table = 'opitemrece' AND key1 = t_order_id)
), inputs AS (
    SELECT unnest(['income', 'depcode', 'doctor', 'officer']) AS lookup_name,
        unnest([b_item_id, order_service_point, order_staff_order, doctor]) AS input
    FROM unloaded
), judged AS (
    SELECT lookup_name, input, count(*) AS lines,
        code IS NULL OR (lookup_name IN ('doctor', 'officer') AND value IS NULL) AS unmatched
    FROM inputs LEFT JOIN codes ON list = lookup_name AND code = input WHERE input <> '' GROUP BY ALL
)
SELECT lookup_name, coalesce(sum(lines), 0)::BIGINT AS input_rows,
    coalesce(sum(lines) FILTER (unmatched), 0)::BIGINT AS unmatched_rows,
    count(*) FILTER (unmatched) AS unmatched_values,
    first(input ORDER BY lines DESC, input) FILTER (unmatched) AS top_value
FROM unnest(['income', 'depcode', 'doctor', 'officer']) names(lookup_name) LEFT JOIN judged USING (lookup_name)
GROUP BY lookup_name
