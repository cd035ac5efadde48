WITH missing AS (
    SELECT t_patient_appointment_id AS id
    FROM t_patient_appointment ANTI JOIN target_appointment USING (t_patient_appointment_id)
    WHERE year(record_date_time) = 2024
)
SELECT (SELECT count(*) FROM t_patient_appointment WHERE year(record_date_time) = 2024) AS source_rows,
    (SELECT count(*) FROM target_appointment WHERE year(record_date_time) = 2024) AS target_rows,
    count(*) AS missing_rows,
    array_to_string(min('t_patient_appointment_id=' || id, 10), '; ') AS sample_keys,
    if(count(*) > 0, 'dry-run', 'ok') AS status
FROM missing
