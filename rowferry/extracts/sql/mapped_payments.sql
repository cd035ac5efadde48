SELECT t_visit_payment_id AS hos_guid, pttype, pttype_note, pttypeno, hospmain, hospsub, begin_date, expire_date
FROM coverage
