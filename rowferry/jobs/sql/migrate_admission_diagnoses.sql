WITH mapped AS (
    SELECT t_diag_icd10_id AS hos_guid,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'iptdiag'), 0)
            + row_number() OVER (ORDER BY t_visit_id, f_diag_icd10_type_id, t_diag_icd10_id) AS ipt_diag_id,
        an, visit_hn AS hn, f_diag_icd10_type_id AS diagtype, replace(trim(diag_icd10_number, ' '), '.', '') AS icd10,
        (SELECT value FROM codes WHERE list = 'doctor' AND code = diag_icd10_staff_doctor) AS doctor,
        (SELECT login FROM logins WHERE staff_id = diag_icd10_staff_doctor) AS staff
    FROM t_diag_icd10 JOIN visits ON t_visit_id = diag_icd10_vn
    WHERE diag_icd10_active = '1' AND f_visit_type_id = '1' AND year(visit_begin_admit_date_time) = 2024
        AND t_diag_icd10_id <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'iptdiag' AND key1 = t_diag_icd10_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
