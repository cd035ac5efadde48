WITH chosen AS (
    SELECT DISTINCT ON (vn) *, vital_signs[1] AS vitals FROM visits
    WHERE year(visit_begin_visit_time) = 2024 AND vn IS NOT NULL AND len(vital_signs) > 0
        AND NOT EXISTS (FROM target_row WHERE target_table = 'opdscreen' AND key1 = vn)
    ORDER BY t_visit_id
), texts AS (
    SELECT vn,
        split_part(vitals.visit_vital_sign_blood_presure, '/', 1) AS bps,
        split_part(vitals.visit_vital_sign_blood_presure, '/', 2) AS bpd,
        vitals.visit_vital_sign_weight AS bw, vitals.visit_vital_sign_heart_rate AS pulse,
        vitals.visit_vital_sign_respiratory_rate AS rr, vitals.visit_vital_sign_height AS height,
        vitals.visit_vital_sign_temperature AS temperature, vitals.visit_vital_sign_bmi AS bmi
    FROM chosen
), trimmed AS (
    SELECT vn, regexp_replace(COLUMNS(* EXCLUDE vn), (FROM padding), '', 'g') FROM texts
), well_formed AS (
    SELECT vn, if(regexp_full_match(COLUMNS(* EXCLUDE vn), (FROM any_decimal)), COLUMNS(* EXCLUDE vn), NULL)::DOUBLE
    FROM trimmed
), measures AS (
    SELECT vn, if(isfinite(COLUMNS(* EXCLUDE vn)), COLUMNS(* EXCLUDE vn), NULL) FROM well_formed
), mapped AS (
    SELECT measures.*, symptoms[1].visit_primary_symptom_main_symptom AS cc,
        symptoms[1].visit_primary_symptom_current_illness AS hpi, pe
    FROM chosen JOIN measures USING (vn) LEFT JOIN exam_texts USING (t_visit_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
