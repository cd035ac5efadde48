WITH mapped AS (
    SELECT t_visit_payment_id AS hos_guid, vn, pttype, pttype_note, pttypeno, hospmain, hospsub, begin_date, expire_date
    FROM coverage JOIN visits USING (t_visit_id)
    WHERE year(visit_begin_visit_time) = 2024 AND t_visit_payment_id <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'visit_pttype' AND key1 = t_visit_payment_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
