WITH
-- Patterns: control characters, what Windows-874 cannot store, Unicode white space, and any decimal number.
controls AS (SELECT '[\x00-\x08\x0B\x0C\x0E-\x1F]'),
not_windows_874 AS (
    SELECT '[^\t\n\r\x20-\x7F\x{A0}\x{0E01}-\x{0E3A}\x{0E3F}-\x{0E5B}'
        || '\x{2013}\x{2014}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2026}\x{20AC}]'
),
white_space AS (SELECT '[\t-\r\x{85}\p{Z}]'),
padding AS (SELECT '^' || (FROM white_space) || '+|' || (FROM white_space) || '+$'),
any_decimal AS (SELECT '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
codes AS (
    SELECT list_name AS list, match_value AS code, min(ret_value) AS value
    FROM code_map WHERE match_value <> '' GROUP BY ALL
),
logins AS (
    SELECT doctor.code AS staff_id, officer.value AS login
    FROM codes doctor JOIN codes officer ON officer.code = doctor.value
    WHERE doctor.list = 'doctor' AND officer.list = 'officer'
),
visits AS (
    SELECT *,
        strftime(visit_begin_visit_time, '%y') || lpad(visit_vn, 10, '0') AS vn,
        if(f_visit_type_id = '1', substr(visit_vn, 2, 2) || lpad(substr(visit_vn, 4), 7, '0'), NULL) AS an
    FROM t_visit
),
visit_symptoms AS (
    SELECT t_visit_id, generate_subscripts(symptoms, 1)::INT AS entry_no, unnest(symptoms, recursive := true)
    FROM t_visit
),
free_texts AS (
    SELECT 'symptom' AS column_name, visit_dx AS text FROM t_visit
    UNION ALL SELECT 'cc', visit_primary_symptom_main_symptom FROM visit_symptoms
    UNION ALL SELECT 'hpi', visit_primary_symptom_current_illness FROM visit_symptoms
    UNION ALL SELECT 'app_cause', patient_appointment FROM t_patient_appointment
    UNION ALL SELECT 'lab_order_result', result_lab_value FROM t_result_lab
),
service_points AS (
    SELECT t_visit_id,
        first(b_service_point_id ORDER BY assign_date_time NULLS LAST, place) AS first_point,
        first(b_service_point_id ORDER BY assign_date_time DESC NULLS FIRST, place) AS last_point
    FROM (
        SELECT t_visit_id, generate_subscripts(services, 1) AS place, unnest(services, recursive := true) FROM t_visit
    )
    GROUP BY t_visit_id
),
exam_texts AS (
    SELECT t_visit_id, string_agg(line, chr(13) ORDER BY part NULLS LAST) AS pe
    FROM (
        SELECT t_visit_id, visit_physical_exam_body AS part,
            concat(part, ' : ', string_agg(visit_physical_exam_detail, ', ' ORDER BY place)) AS line
        FROM (SELECT t_visit_id, generate_subscripts(exams, 1) AS place, unnest(exams, recursive := true) FROM t_visit)
        GROUP BY t_visit_id, part
    )
    GROUP BY t_visit_id
),
tied_appointments AS (
    SELECT a.*, if(length(visit_id_make_appointment) >= 18, visit_id_make_appointment, (
        SELECT v.t_visit_id FROM t_visit v
        WHERE v.t_patient_id = a.t_patient_id AND visit_begin_visit_time < a.record_date_time::DATE
        ORDER BY visit_begin_visit_time DESC, v.t_visit_id DESC LIMIT 1
    )) AS t_visit_id
    FROM t_patient_appointment a
),
card_dates AS (
    SELECT DISTINCT card_text, try_cast(regexp_extract(card_text, '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) AS card_date
    FROM (
        SELECT unnest([visit_payment_card_issue_date, visit_payment_card_expire_date]) AS card_text FROM t_visit_payment
    )
    WHERE card_date >= DATE '0001-01-01'
),
coverage AS (
    SELECT *,
        (SELECT value FROM codes WHERE list = 'pttype' AND code = b_contract_plans_id) AS pttype,
        (SELECT value FROM codes WHERE list = 'contract' AND code = b_contract_id) AS pttype_note,
        visit_payment_card_number AS pttypeno,
        visit_payment_main_hospital AS hospmain,
        visit_payment_sub_hospital AS hospsub,
        (SELECT card_date FROM card_dates WHERE card_text = visit_payment_card_issue_date) AS begin_date,
        (SELECT card_date FROM card_dates WHERE card_text = visit_payment_card_expire_date) AS expire_date,
        if(regexp_full_match(visit_payment_priority, ' *[0-9]{1,9} *'), visit_payment_priority::INT + 1, 1)
            AS pttype_number
    FROM t_visit_payment
),
newest_plans AS (
    SELECT t_visit_id, first(b_contract_plans_id ORDER BY t_visit_payment_id DESC) AS plan_id
    FROM t_visit_payment WHERE visit_payment_active = '1' GROUP BY t_visit_id
),
primary_doctors AS (
    SELECT diag_icd10_vn AS t_visit_id, first(diag_icd10_staff_doctor ORDER BY t_diag_icd10_id DESC) AS doctor_id
    FROM t_diag_icd10 WHERE f_diag_icd10_type_id = '1' GROUP BY diag_icd10_vn
),
live_orders AS (
    SELECT t_order.*,
        (order_qty::DECIMAL(20, 2) * order_price)::DECIMAL(24, 4) AS line_amount,
        if(year(order_date_time) >= 2400, order_date_time - INTERVAL 543 YEAR, order_date_time) AS gregorian_time,
        value AS item_group,
        CASE WHEN value IN ('1', '4') THEN 'IRx' WHEN value IN ('2', '3', '5', '6', '7') THEN 'ATO' END AS order_type
    FROM t_order LEFT JOIN codes ON list = 'item_group' AND code = b_item_subgroup_id
    WHERE f_order_status_id <> '3'
),
order_batches AS (
    SELECT t_visit_id, order_type, order_date_time, count(*) AS item_count, coalesce(sum(line_amount), 0) AS amount,
        min(order_staff_order) AS staff_id, min(t_order_id) AS first_order_id,
        string_agg(t_order_id, ',' ORDER BY t_order_id) AS order_ids
    FROM live_orders JOIN t_visit USING (t_visit_id) WHERE f_visit_type_id = '1' GROUP BY ALL
),
tested_results AS (
    SELECT *, (SELECT value FROM codes WHERE list = 'lab_items' AND code = test) AS test_code
    FROM (
        SELECT t_result_lab.*, coalesce(nullif(value, ''), nullif(b_item_id, '')) AS test
        FROM t_result_lab LEFT JOIN codes ON list = 'result_item' AND code = b_item_lab_result_id
    )
),
active_drugs AS (
    SELECT *,
        concat(b_item_drug_instruction_id, order_drug_dose, b_item_drug_uom_id_use, b_item_drug_frequency_id)
            AS usage_key
    FROM (SELECT t_order_id, generate_subscripts(drugs, 1) AS place, unnest(drugs, recursive := true) FROM t_order)
    WHERE order_drug_active = '1'
),
bills AS (
    SELECT *, if(billing_active = '0', 0, coalesce(billing_amount, 0))::DECIMAL(12, 2) AS booked
    FROM t_billing WHERE billing_kind = 'invoice' OR (billing_kind = 'receipt' AND billing_amount >= 0)
),
batch_items AS (
    SELECT key1, order_no, nullif(regexp_replace(part, (FROM padding), '', 'g'), '') AS item
    FROM (SELECT *, unnest(string_split(key1, ',')) AS part FROM target_row WHERE target_table = 'ipt_order_no')
),
masked_errors AS (
    SELECT *,
        message.regexp_replace('\([^)]*\)=\([^)]*\)', '(…)=(…)', 'g').regexp_replace($$'[^']*'$$, $$'…'$$, 'g')
            .regexp_replace('"[^"]*"', '"…"', 'g').regexp_replace('[0-9]+', 'N', 'g').left(200) AS reason,
        coalesce(
            nullif(regexp_extract(message, $$(?i:for column) ['"`]?(\w+)$$, 1), ''),
            nullif(regexp_extract(message, $$(?i:column) '(\w+)' (?i:cannot be null)$$, 1), ''),
            nullif(regexp_extract(message, 'Key \(([^)]+)\)=\([^)]*\)', 1), '')
        ) AS field
    FROM (SELECT * REPLACE (coalesce(message, '') AS message) FROM load_error)
),
marks AS (
    SELECT target_table, max(row_id) AS last_id, max(order_no) AS last_order_no,
        max(try_cast(row_code AS HUGEINT)) FILTER (regexp_full_match(row_code, '[0-9]+')) AS last_code
    FROM target_row GROUP BY target_table
)
