WITH readings AS (
    SELECT t_order_id AS hos_guid, b_item_id AS specimen_code, record_date_time AS update_datetime,
        min(result_lab_value) AS result
    FROM t_result_lab WHERE t_order_id <> '' GROUP BY ALL
),
offered AS (
    SELECT readings.*, value AS lab_items_code, CASE
        WHEN coalesce(result, '') = '' THEN 'result_required'
        WHEN NOT EXISTS (FROM target_row WHERE target_table = 'lab_head' AND key1 = hos_guid) THEN 'header_required'
    END AS refused_by
    FROM readings LEFT JOIN codes ON list = 'lab_items' AND code = specimen_code
    WHERE NOT EXISTS (
        FROM target_row WHERE target_table = 'lab_order' AND key1 = hos_guid AND key2 IS NOT DISTINCT FROM value
    )
),
judged AS (
    SELECT *, CASE
        WHEN refused_by IS NOT NULL THEN 'failed'
        WHEN lab_items_code IS NOT NULL AND row_number() OVER turns > 1 THEN 'skipped'
        ELSE 'inserted'
    END AS outcome
    FROM offered
    WINDOW turns AS (
        PARTITION BY hos_guid, lab_items_code, refused_by ORDER BY update_datetime NULLS LAST, specimen_code NULLS LAST
    )
)
SELECT hos_guid, specimen_code, update_datetime, lab_items_code, outcome, refused_by,
    if(outcome = 'inserted', result, NULL) AS stored_result
FROM judged
