WITH charged AS (
    SELECT t_visit_payment_id AS id, b_contract_plans_id, CASE
        WHEN vn IS NULL THEN ['required', 'vn']
        WHEN pttype IS NULL THEN ['required', 'pttype']
        WHEN id > min(id) OVER (PARTITION BY vn, pttype) THEN ['collides_in_load', 'vn,pttype']
        ELSE ['loads']
    END AS fault
    FROM coverage JOIN visits USING (t_visit_id)
    WHERE year(visit_begin_visit_time) = 2024 AND t_visit_payment_id <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'visit_pttype' AND key1 = t_visit_payment_id)
)
SELECT fault[1] AS reason, fault[2] AS field, count(*) AS row_count, count(DISTINCT b_contract_plans_id) AS plans,
    array_to_string(min(id, 5), ',') AS sample_keys
FROM charged GROUP BY ALL
