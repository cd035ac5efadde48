WITH queued AS (
    SELECT *, row_number() OVER (
        PARTITION BY visit_begin_visit_time::DATE ORDER BY visit_begin_visit_time, t_visit_id
    ) AS oqueue
    FROM visits WHERE year(visit_begin_visit_time) = 2024 AND f_visit_status_id <> '4'
), chosen AS (
    SELECT DISTINCT ON (vn) * FROM queued
    WHERE vn IS NOT NULL AND NOT EXISTS (FROM target_row WHERE target_table = 'ovst' AND key1 = vn)
    ORDER BY visit_begin_visit_time DESC, t_visit_id
), mapped AS (
    SELECT vn, t_visit_id AS oldcode, visit_hn AS hn, an,
        visit_begin_visit_time::DATE AS vstdate, strftime(visit_begin_visit_time, '%H:%M:%S') AS vsttime, oqueue,
        if(vsttime BETWEEN '08:00:00' AND '16:00:00', '1', '2') AS visit_type,
        (SELECT value FROM codes WHERE list = 'doctor' AND code = doctor_id) AS doctor,
        (SELECT value FROM codes WHERE list = 'pttype' AND code = plan_id) AS pttype,
        (SELECT value FROM codes WHERE list = 'depcode' AND code = first_point) AS main_dep,
        (SELECT value FROM codes WHERE list = 'depcode' AND code = last_point) AS cur_dep,
        (SELECT login FROM logins WHERE staff_id = user_record_id) AS staff
    FROM chosen
    LEFT JOIN primary_doctors USING (t_visit_id)
    LEFT JOIN newest_plans USING (t_visit_id)
    LEFT JOIN service_points USING (t_visit_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
