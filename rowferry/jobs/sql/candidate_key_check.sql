WITH candidates AS (
    SELECT mask, concat_ws(
        ',', if(mask & 1, 't_order_id', NULL), if(mask & 2, 'b_item_id', NULL),
        if(mask & 4, 'record_date_time', NULL), if(mask & 8, 'result_lab_value', NULL)
    ) AS key_columns
    FROM range(1, 16) masks(mask)
), keys AS (
    SELECT mask, count(*) AS size, list_where(
        [t_order_id, b_item_id, record_date_time::VARCHAR, result_lab_value],
        [mask & 1 > 0, mask & 2 > 0, mask & 4 > 0, mask & 8 > 0]
    ) AS parts
    FROM (SELECT *, unnest(range(1, 16)) AS mask FROM t_result_lab) GROUP BY mask, parts
)
SELECT key_columns, count(size) AS distinct_keys,
    coalesce(sum(size) FILTER (list_count(parts) < len(parts)), 0)::BIGINT AS null_rows,
    (SELECT count(*) FROM t_result_lab) - count(size) AS dropped_rows,
    (SELECT count(DISTINCT t_result_lab) FROM t_result_lab) - count(size) AS lost_versions,
    coalesce(max(size), 0) AS largest_group,
    (SELECT count(DISTINCT t_result_lab) FROM t_result_lab) = count(size) AS usable
FROM candidates LEFT JOIN keys USING (mask) GROUP BY key_columns
