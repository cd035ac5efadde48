SELECT t_billing_id, billing_receipt_number,
    if(count(*) OVER (PARTITION BY billing_receipt_number) > 1, 9, 99) AS book_number,
    if(
        book_number = 9,
        '9:' || row_number() OVER (ORDER BY record_date_time, t_billing_id),
        '99;' || coalesce(nullif(ltrim(billing_receipt_number, '0'), ''), '0')
    ) AS rcpno
FROM bills WHERE billing_kind = 'receipt'
