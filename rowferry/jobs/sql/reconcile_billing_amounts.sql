WITH paired AS (
    SELECT t_billing_id, billing_kind, record_date_time, booked, count(key1) AS copies, coalesce(sum(amount), 0) AS held
    FROM bills LEFT JOIN target_row
        ON key1 = t_billing_id AND target_table = if(billing_kind = 'invoice', 'rcpt_debt', 'rcpt_print')
    GROUP BY ALL
)
SELECT billing_kind, date_trunc('month', record_date_time)::DATE AS bill_month,
    count(*) AS source_rows, sum(booked) AS expected_amount,
    count(*) FILTER (copies = 0) AS missing_rows, coalesce(sum(booked) FILTER (copies = 0), 0) AS missing_amount,
    sum(held) AS stored_amount, count(*) FILTER (copies > 0 AND held <> booked) AS differing_rows,
    expected_amount - missing_amount - stored_amount AS unexplained_amount
FROM paired GROUP BY billing_kind, bill_month
