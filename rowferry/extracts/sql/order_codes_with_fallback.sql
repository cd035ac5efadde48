SELECT t_order_id, b_item_id, order_service_point, if(items.code IS NULL, nullif(b_item_id, ''), items.value) AS icode,
    if(departments.code IS NULL, '999', departments.value) AS department
FROM t_order
LEFT JOIN codes items ON items.list = 'icode' AND items.code = b_item_id
LEFT JOIN codes departments ON departments.list = 'depcode' AND departments.code = order_service_point
