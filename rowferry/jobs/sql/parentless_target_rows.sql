WITH links(child_table, child_column, parent) AS (
    VALUES ('ovstdiag', 'vn', 'visit'), ('opdscreen', 'vn', 'visit'), ('patient_history_hpi', 'vn', 'visit'),
        ('lab_order', 'hos_guid', 'header'), ('lab_order_service', 'lab_order_number', 'header number')
), children AS (
    SELECT target_table, if(target_table = 'lab_order_service', order_no::VARCHAR, key1) AS id FROM target_row
), parents(kind, parent_id) AS (
    SELECT 'visit', key1 FROM target_row WHERE target_table = 'ovst'
    UNION SELECT 'header', key1 FROM target_row WHERE target_table = 'lab_head'
    UNION SELECT 'header number', row_id::VARCHAR FROM target_row WHERE target_table = 'lab_head'
), traced AS (
    SELECT *, if(id <> '' AND parent_id IS NULL, id, NULL) AS orphan
    FROM links LEFT JOIN children ON target_table = child_table LEFT JOIN parents ON kind = parent AND parent_id = id
)
SELECT child_table, child_column, count(target_table) AS child_rows,
    count(target_table) FILTER (coalesce(id, '') = '') AS blank_rows,
    count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_values, min(orphan) AS first_orphan
FROM traced GROUP BY ALL
