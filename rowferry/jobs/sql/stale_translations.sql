WITH lists(origin_table, list) AS (
    VALUES ('s_drugitems', 'icode'), ('s_drugitems', 'income'), ('kskdepartment', 'depcode'), ('doctor', 'doctor'),
        ('officer', 'officer')
),
books AS (
    SELECT 'old' AS age, * FROM codes
    UNION ALL
    SELECT 'new', list, ref_id, min(if(list = 'income', value2, value1))
    FROM normalised_row JOIN lists USING (origin_table) WHERE ref_id <> '' GROUP BY list, ref_id
),
charges AS (
    SELECT t_order_id AS idr, ages.age, if(items.code IS NULL, nullif(b_item_id, ''), items.value) AS icode,
        incomes.value AS income, departments.value AS dep_code, doctors.value AS doctor, officers.value AS staff
    FROM t_order
    CROSS JOIN (VALUES ('old'), ('new')) ages(age)
    LEFT JOIN books items ON items.age = ages.age AND items.list = 'icode' AND items.code = b_item_id
    LEFT JOIN books incomes ON incomes.age = ages.age AND incomes.list = 'income' AND incomes.code = b_item_id
    LEFT JOIN books departments
        ON departments.age = ages.age AND departments.list = 'depcode' AND departments.code = order_service_point
    LEFT JOIN books doctors ON doctors.age = ages.age AND doctors.list = 'doctor' AND doctors.code = order_staff_order
    LEFT JOIN books officers ON officers.age = ages.age AND officers.list = 'officer' AND officers.code = doctors.value
    WHERE t_order_id <> '' AND t_order_id IN (SELECT key1 FROM target_row WHERE target_table = 'opitemrece')
),
compared AS (
    SELECT idr, column_name, max(value) FILTER (age = 'old') AS old_value, max(value) FILTER (age = 'new') AS new_value
    FROM charges UNPIVOT INCLUDE NULLS (value FOR column_name IN (icode, income, dep_code, doctor, staff))
    GROUP BY idr, column_name
)
SELECT *, CASE WHEN old_value IS NULL THEN 'gained' WHEN new_value IS NULL THEN 'lost' ELSE 'changed' END AS change_kind
FROM compared WHERE old_value IS DISTINCT FROM new_value
