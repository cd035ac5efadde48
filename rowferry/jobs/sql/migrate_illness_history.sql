WITH chosen AS (
    SELECT DISTINCT ON (vn) *, symptoms[1] AS history FROM visits
    WHERE year(visit_begin_visit_time) = 2024 AND vn IS NOT NULL AND len(symptoms) > 0
        AND NOT EXISTS (FROM target_row WHERE target_table = 'patient_history_hpi' AND key1 = vn)
    ORDER BY t_visit_id
), last_queues AS (
    SELECT vn, first(b_visit_queue_setup_id ORDER BY t_visit_queue_map_id DESC NULLS FIRST, place) AS queue_id
    FROM (SELECT vn, generate_subscripts(queues, 1) AS place, unnest(queues, recursive := true) FROM chosen)
    WHERE visit_queue_map_active = '1' GROUP BY vn
), mapped AS (
    SELECT vn,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'patient_history_hpi'), 0)
            + row_number() OVER (ORDER BY vn) AS patient_history_hpi_id,
        history.record_date_time::DATE AS entry_date, strftime(history.record_date_time, '%H:%M:%S') AS entry_time,
        translate(history.visit_primary_symptom_current_illness, '''"', '  ')
            .replace('&', ' and ').replace('<', 'น้อยกว่า').replace('>', 'มากกว่า') AS hpi_text,
        (SELECT value FROM codes WHERE list = 'doctor' AND code = doctor_id) AS doctor_code,
        (SELECT value FROM codes WHERE list = 'depcode' AND code = queue_id) AS depcode
    FROM chosen LEFT JOIN primary_doctors USING (t_visit_id) LEFT JOIN last_queues USING (vn)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
