SELECT t_visit_id, entry_no, t_visit_primary_symptom_id, visit_primary_symptom_main_symptom
FROM visit_symptoms
WHERE t_visit_primary_symptom_id <> ''
    AND regexp_replace(visit_primary_symptom_main_symptom, (FROM white_space), '', 'g') <> ''
