SELECT t_order_id, result_lab_value,
    if(regexp_full_match(bare, (FROM any_decimal)) AND isfinite(try_cast(bare AS DOUBLE)), bare::DOUBLE, NULL) AS number
FROM (SELECT *, regexp_replace(result_lab_value, (FROM padding), '', 'g') AS bare FROM t_result_lab)
