WITH cleaned AS (
    SELECT t_visit_id, entry_no, visit_primary_symptom_current_illness AS raw,
        regexp_replace(visit_primary_symptom_current_illness, (FROM controls), '', 'g') AS plain,
        regexp_replace(visit_primary_symptom_current_illness, (FROM not_windows_874), '', 'g') AS storable
    FROM visit_symptoms
)
SELECT t_visit_id, entry_no, left(storable, 1000) AS clean_text,
    coalesce(length(raw) - length(plain), 0)::INT AS controls_removed,
    coalesce(length(plain) - length(storable), 0)::INT AS foreign_removed,
    coalesce(length(storable) > 1000, false) AS was_cut
FROM cleaned
