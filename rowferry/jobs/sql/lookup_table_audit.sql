WITH used AS (
    SELECT list_name, match_value, count(*) AS order_rows, coalesce(sum(line_amount), 0) AS order_amount
    FROM (
        SELECT line_amount, unnest(['icode', 'income', 'depcode', 'doctor']) AS list_name,
            unnest([b_item_id, b_item_id, order_service_point, order_staff_order]) AS match_value
        FROM live_orders
    )
    WHERE match_value <> '' GROUP BY ALL
), listed AS (
    SELECT list_name, match_value, count(DISTINCT ret_value) AS results,
        string_agg(DISTINCT ret_value, ',' ORDER BY ret_value) AS candidates
    FROM code_map GROUP BY ALL
)
SELECT list_name, match_value,
    CASE WHEN results IS NULL THEN 'unlisted' WHEN results = 0 THEN 'null_result' ELSE 'ambiguous' END AS problem,
    candidates, order_rows, order_amount
FROM used LEFT JOIN listed USING (list_name, match_value) WHERE results IS DISTINCT FROM 1
