SELECT DISTINCT * FROM t_result_lab
