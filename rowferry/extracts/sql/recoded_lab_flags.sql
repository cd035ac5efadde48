SELECT t_order_id, result_lab_normal_flag,
    coalesce(list_position(['L', 'H', 'LL', 'HH'], result_lab_normal_flag), 0) + 1 AS lab_result_status,
    if(lab_result_status IN (2, 3), 'Y', NULL) AS abnormal_result,
    if(lab_result_status > 3, 'Y', NULL) AS critical_result
FROM t_result_lab
