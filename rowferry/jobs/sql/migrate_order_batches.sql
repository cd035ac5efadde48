WITH unloaded AS (
    SELECT *, row_number() OVER (ORDER BY first_order_id) AS place FROM order_batches
    WHERE year(order_date_time) = 2024 AND order_ids <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'ipt_order_no' AND key1 = order_ids)
), mapped AS (
    SELECT order_ids AS oldcode,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'ipt_order_no'), 0) + place AS ipt_order_id,
        coalesce((SELECT last_order_no FROM marks WHERE target_table = 'ipt_order_no'), 0) + place AS order_no,
        t_visit_id AS hos_guid, order_type,
        order_date_time::DATE AS rxdate, strftime(order_date_time, '%H:%M:%S') AS rxtime, item_count, b.amount,
        (SELECT value FROM codes WHERE list = 'doctor' AND code = b.staff_id) AS doctor_code,
        (SELECT login FROM logins WHERE staff_id = b.staff_id) AS entry_staff,
        (SELECT min(row_code) FROM target_row WHERE target_table = 'ipt' AND key1 = t_visit_id) AS ward
    FROM unloaded b
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
