SELECT t_visit_id, pe FROM t_visit LEFT JOIN exam_texts USING (t_visit_id)
