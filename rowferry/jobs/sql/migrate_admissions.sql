WITH admitted AS (
    SELECT *,
        trim(drgs[1].adjrw, ' ') AS weighting,
        regexp_extract(vital_signs[1].visit_vital_sign_weight, '^ *([0-9]+)(?:\.([0-9]+))? *$', ['kilos', 'rest']) AS w,
        regexp_extract(vital_signs[1].visit_vital_sign_height, '^ *([0-9]+)(?:\.[0-9]+)? *$', 1) AS height,
        (
            SELECT b_contract_plans_id FROM t_visit_payment p
            WHERE p.t_visit_id = v.t_visit_id AND visit_payment_active = '1' ORDER BY t_visit_payment_id LIMIT 1
        ) AS plan_id
    FROM visits v
    WHERE f_visit_type_id = '1' AND year(visit_begin_admit_date_time) = 2024 AND t_visit_id <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'ipt' AND key1 = t_visit_id)
), mapped AS (
    SELECT t_visit_id AS hos_guid, an, visit_hn AS hn,
        visit_begin_admit_date_time::DATE AS regdate, visit_ipd_discharge_date_time::DATE AS dchdate,
        if(dchdate IS NULL, 'N', 'Y') AS confirm_discharge,
        lpad(nullif(trim(f_visit_ipd_discharge_status_id, ' '), ''), 2, '0') AS dchstts,
        (SELECT value FROM codes WHERE list = 'ward' AND code = b_visit_ward_id) AS ward,
        (SELECT value FROM codes WHERE list = 'doctor' AND code = visit_patient_self_doctor) AS admdoctor,
        (SELECT value FROM codes WHERE list = 'pttype' AND code = plan_id) AS pttype,
        (
            SELECT replace(diag_icd10_number, '.', '') FROM t_diag_icd10
            WHERE diag_icd10_vn = t_visit_id AND f_diag_icd10_type_id = '1' ORDER BY t_diag_icd10_id LIMIT 1
        ) AS provision_dx_icd,
        drgs[1].drg AS drg,
        CASE WHEN regexp_full_match(weighting, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(weighting AS DOUBLE))
            THEN weighting::DOUBLE END AS adjrw,
        try_cast(nullif(w.kilos, '') || rpad(w.rest, 3, '0') AS BIGINT) AS bw,
        try_cast(height AS BIGINT) AS body_height
    FROM admitted
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
