SELECT t_visit_id, regexp_replace(visit_dx, (FROM controls), '', 'g') AS clean_text,
    regexp_matches(visit_dx, (FROM controls)) AS had_controls
FROM t_visit
