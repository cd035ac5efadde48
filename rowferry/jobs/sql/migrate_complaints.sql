WITH chosen AS (
    SELECT DISTINCT ON (t_visit_primary_symptom_id) s.*, vn
    FROM visit_symptoms s JOIN visits USING (t_visit_id)
    WHERE year(visit_begin_visit_time) = 2024 AND t_visit_primary_symptom_id <> ''
        AND regexp_replace(visit_primary_symptom_main_symptom, (FROM white_space), '', 'g') <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'opdscreen_cc_list' AND key1 = t_visit_primary_symptom_id)
    ORDER BY t_visit_id, entry_no
), mapped AS (
    SELECT t_visit_primary_symptom_id AS hos_guid,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'opdscreen_cc_list'), 0)
            + row_number() OVER (ORDER BY t_visit_primary_symptom_id) AS opdscreen_cc_list_id,
        vn, visit_primary_symptom_main_symptom AS cc,
        record_date_time AS entry_datetime, record_date_time AS update_datetime,
        (SELECT login FROM logins WHERE staff_id = user_record_id) AS staff,
        (SELECT value FROM codes WHERE list = 'doctor' AND code = doctor_id) AS doctor_code
    FROM chosen LEFT JOIN primary_doctors USING (t_visit_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
