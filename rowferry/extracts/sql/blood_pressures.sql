SELECT t_visit_id, vitals.visit_vital_sign_blood_presure AS reading,
    nullif(string_split(reading, '/')[1], '') AS systolic, nullif(string_split(reading, '/')[2], '') AS diastolic
FROM (SELECT t_visit_id, unnest(vital_signs) AS vitals FROM t_visit)
