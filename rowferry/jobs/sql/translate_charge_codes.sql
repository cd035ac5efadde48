WITH translated AS (
    SELECT t_order.*, if(items.code IS NULL, nullif(b_item_id, ''), items.value) AS icode,
        (SELECT value FROM codes WHERE list = 'income' AND code = b_item_id) AS income,
        (SELECT value FROM codes WHERE list = 'depcode' AND code = order_service_point) AS dep_code,
        (SELECT value FROM codes WHERE list = 'doctor' AND code = order_staff_order) AS doctor,
        (SELECT login FROM logins WHERE staff_id = order_staff_order) AS staff
    FROM t_order LEFT JOIN codes items ON items.list = 'icode' AND items.code = b_item_id
)
SELECT t_order_id, icode, income, dep_code, doctor, staff, nullif(concat_ws(
    ',',
    if(icode IS NULL AND b_item_id <> '', 'icode', NULL),
    if(income IS NULL AND b_item_id <> '', 'income', NULL),
    if(dep_code IS NULL AND order_service_point <> '', 'dep_code', NULL),
    if(doctor IS NULL AND order_staff_order <> '', 'doctor', NULL),
    if(staff IS NULL AND order_staff_order <> '', 'staff', NULL)
), '') AS lost_columns
FROM translated
