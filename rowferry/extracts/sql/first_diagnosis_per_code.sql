SELECT diag_icd10_vn AS t_visit_id, replace(diag_icd10_number, '.', '') AS icd10,
    min(t_diag_icd10_id) AS t_diag_icd10_id
FROM t_diag_icd10 GROUP BY ALL
