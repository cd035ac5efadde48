WITH links(child_table, child_column, parent) AS (
    VALUES ('t_visit_payment', 't_visit_id', 'visit'), ('t_diag_icd10', 'diag_icd10_vn', 'visit'),
        ('t_order', 't_visit_id', 'visit'), ('t_billing', 't_visit_id', 'visit'),
        ('t_result_lab', 't_order_id', 'order'), ('t_billing', 't_payment_id', 'payment'),
        ('t_visit', 't_patient_id', 'patient'), ('t_patient_appointment', 't_patient_id', 'patient')
), children(child_table, child_column, id) AS (
    SELECT 't_visit_payment', 't_visit_id', t_visit_id FROM t_visit_payment
    UNION ALL SELECT 't_diag_icd10', 'diag_icd10_vn', diag_icd10_vn FROM t_diag_icd10
    UNION ALL SELECT 't_order', 't_visit_id', t_visit_id FROM t_order
    UNION ALL SELECT 't_billing', 't_visit_id', t_visit_id FROM t_billing
    UNION ALL SELECT 't_result_lab', 't_order_id', t_order_id FROM t_result_lab
    UNION ALL SELECT 't_billing', 't_payment_id', t_payment_id FROM t_billing
    UNION ALL SELECT 't_visit', 't_patient_id', t_patient_id FROM t_visit
    UNION ALL SELECT 't_patient_appointment', 't_patient_id', t_patient_id FROM t_patient_appointment
), parents(kind, parent_id) AS (
    SELECT 'visit', t_visit_id FROM t_visit
    UNION SELECT 'order', t_order_id FROM t_order
    UNION SELECT 'payment', t_visit_payment_id FROM t_visit_payment
    UNION SELECT 'patient', t_patient_id FROM t_person
), traced AS (
    SELECT child_table, child_column, children.child_table AS counted, id,
        if(id <> '' AND parent_id IS NULL, id, NULL) AS orphan
    FROM links LEFT JOIN children USING (child_table, child_column)
    LEFT JOIN parents ON kind = parent AND parent_id = id
)
SELECT child_table, child_column, count(counted) AS child_rows,
    count(counted) FILTER (coalesce(id, '') = '') AS blank_rows,
    count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_values, min(orphan) AS first_orphan
FROM traced GROUP BY ALL
