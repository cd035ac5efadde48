SELECT date_trunc('month', gregorian_time)::DATE AS order_month, count(*) AS order_rows,
    count(*) FILTER (buddhist) AS buddhist_rows,
    count(*) FILTER (buddhist AND f_visit_type_id = '1') AS inpatient_rows,
    count(*) FILTER (buddhist AND item_group = '2') AS lab_rows,
    coalesce(sum(line_amount) FILTER (buddhist), 0) AS buddhist_amount
FROM (SELECT *, year(order_date_time) >= 2400 AS buddhist FROM live_orders) JOIN t_visit USING (t_visit_id)
GROUP BY order_month
