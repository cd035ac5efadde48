WITH entries AS (
    SELECT d.* FROM active_drugs d JOIN live_orders USING (t_order_id) JOIN t_visit USING (t_visit_id)
), new_usages AS (
    SELECT usage_key, printf(
        '%07d',
        coalesce((SELECT last_code FROM marks WHERE target_table = 'drugusage'), 0)
            + row_number() OVER (ORDER BY usage_key)
    ) AS new_code
    FROM entries
    WHERE usage_key <> '' AND NOT EXISTS (FROM target_row WHERE target_table = 'drugusage' AND key1 = usage_key)
    GROUP BY usage_key
)
SELECT t_order_id AS idr, usage_key AS sp_use,
    coalesce(new_code, (SELECT min(row_code) FROM target_row WHERE target_table = 'drugusage' AND key1 = usage_key))
        AS drugusage,
    new_code IS NOT NULL AS usage_new
FROM (SELECT DISTINCT ON (t_order_id) * FROM entries ORDER BY place) LEFT JOIN new_usages USING (usage_key)
WHERE usage_key <> '' AND t_order_id <> ''
    AND NOT EXISTS (FROM target_row WHERE target_table = 'opitemrece' AND key1 = t_order_id)
