WITH coded AS (
    SELECT *, regexp_replace(replace(diag_icd10_number, '.', ''), (FROM controls), '', 'g') AS icd10
    FROM t_diag_icd10 JOIN visits ON t_visit_id = diag_icd10_vn
    WHERE year(visit_begin_visit_time) = 2024 AND vn IS NOT NULL
), chosen AS (
    SELECT DISTINCT ON (vn, icd10) * FROM coded
    WHERE NOT EXISTS (FROM target_row WHERE target_table = 'ovstdiag' AND key1 = vn AND key2 IS NOT DISTINCT FROM icd10)
    ORDER BY t_diag_icd10_id
), mapped AS (
    SELECT vn, icd10,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'ovstdiag'), 0)
            + row_number() OVER (ORDER BY vn, icd10) AS ovst_diag_id,
        t_diag_icd10_id AS hos_guid, f_diag_icd10_type_id AS diagtype, visit_hn AS hn,
        visit_begin_visit_time::DATE AS vstdate, strftime(visit_begin_visit_time, '%H:%M:%S') AS vsttime,
        (SELECT value FROM codes WHERE list = 'doctor' AND code = diag_icd10_staff_doctor) AS doctor,
        (SELECT login FROM logins WHERE staff_id = diag_icd10_staff_doctor) AS staff
    FROM chosen
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
