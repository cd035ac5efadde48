WITH mapped AS (
    SELECT t_visit_payment_id AS hos_guid,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'ipt_pttype'), 0)
            + row_number() OVER (ORDER BY t_visit_id, pttype_number, t_visit_payment_id) AS ipt_pttype_id,
        an, pttype_number, pttype, pttype_note, pttypeno, hospmain, hospsub, begin_date, expire_date
    FROM coverage JOIN visits USING (t_visit_id)
    WHERE visit_payment_active = '1' AND f_visit_type_id = '1' AND year(visit_begin_admit_date_time) = 2024
        AND t_visit_payment_id <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'ipt_pttype' AND key1 = t_visit_payment_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
