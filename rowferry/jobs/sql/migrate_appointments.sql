WITH mapped AS (
    SELECT t_patient_appointment_id AS hos_guid,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'oapp'), 0)
            + row_number() OVER (ORDER BY t_patient_appointment_id) AS oapp_id,
        visit_hn AS hn, coalesce(vn, '0') AS vn, visit_begin_visit_time::DATE AS vstdate,
        patient_appointment_date AS nextdate, if(codes.code IS NULL, '999', codes.value) AS clinic,
        (SELECT login FROM logins WHERE staff_id = patient_appointment_staff) AS app_user,
        list_aggregate(order_names, 'string_agg', ' , ') AS note,
        CASE patient_appointment_status WHEN '6' THEN 2 WHEN '2' THEN 3 WHEN '5' THEN 3 WHEN '3' THEN 4 ELSE 1 END
            AS oapp_status_id
    FROM tied_appointments
    LEFT JOIN visits USING (t_visit_id)
    LEFT JOIN codes ON list = 'clinic' AND code = patient_appointment_clinic
    WHERE year(record_date_time) = 2024 AND t_patient_appointment_id <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'oapp' AND key1 = t_patient_appointment_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
