SELECT t_visit_payment_id,
    CASE WHEN regexp_full_match(visit_payment_priority, ' *-?[0-9]+(\.[0-9]+)? *')
        AND isfinite(try_cast(visit_payment_priority AS DOUBLE)) THEN visit_payment_priority::DOUBLE END AS priority,
    pttype_number, begin_date, expire_date
FROM coverage
