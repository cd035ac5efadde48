SELECT t_billing_id, user_record_id,
    (SELECT value FROM codes WHERE list = 'doctor' AND code = user_record_id) AS doctor,
    (SELECT login FROM logins WHERE staff_id = user_record_id) AS login
FROM t_billing
