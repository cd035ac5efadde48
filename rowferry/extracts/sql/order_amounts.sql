SELECT t_order_id, (order_qty::DECIMAL(20, 2) * order_price)::DECIMAL(24, 4) AS sum_price,
    coalesce(sum_price, 0) AS batch_amount
FROM t_order
