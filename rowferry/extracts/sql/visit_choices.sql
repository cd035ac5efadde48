SELECT t_visit_id,
    (SELECT max(t_diag_icd10_id) FROM t_diag_icd10 WHERE diag_icd10_vn = v.t_visit_id AND f_diag_icd10_type_id = '1')
        AS t_diag_icd10_id,
    (SELECT max(t_visit_payment_id) FROM t_visit_payment p
        WHERE p.t_visit_id = v.t_visit_id AND visit_payment_active = '1') AS t_visit_payment_id,
    first_point, last_point
FROM t_visit v LEFT JOIN service_points USING (t_visit_id)
