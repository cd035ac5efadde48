SELECT t_diag_icd10_id, diag_icd10_vn AS t_visit_id, diag_icd10_number
FROM t_diag_icd10 WHERE diag_icd10_vn IN (SELECT t_visit_id FROM t_visit WHERE f_visit_type_id = '1')
