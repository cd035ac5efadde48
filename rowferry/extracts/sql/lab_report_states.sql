SELECT t_order_id, t_visit_id, max(record_date_time) AS reported_at, min(user_record_id) AS reporter,
    bool_or(result_lab_value IS NOT NULL) AS reported
FROM t_result_lab GROUP BY ALL
