SELECT t_order_id, order_date_time,
    date_trunc('second', order_date_time - to_years(if(year(order_date_time) >= 2400, 543, 0))) AS gregorian_time
FROM t_order
