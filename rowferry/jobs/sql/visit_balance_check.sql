WITH totals AS (
    SELECT t_visit_id,
        (SELECT coalesce(sum(line_amount), 0) FROM live_orders o WHERE o.t_visit_id = v.t_visit_id) AS charged,
        coalesce(sum(booked) FILTER (billing_kind = 'invoice'), 0) AS invoiced,
        coalesce(sum(booked) FILTER (billing_kind = 'receipt'), 0) AS paid
    FROM t_visit v LEFT JOIN bills USING (t_visit_id) GROUP BY t_visit_id
)
SELECT *, charged - invoiced::DECIMAL(38, 4) AS difference FROM totals WHERE abs(difference) >= 0.01
