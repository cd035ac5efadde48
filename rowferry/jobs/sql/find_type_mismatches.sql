WITH cells AS (
    SELECT t_visit_payment_id, unnest([1, 2, 3, 4]) AS place,
        unnest([
            'visit_payment_active', 'visit_payment_priority',
            'visit_payment_card_issue_date', 'visit_payment_card_expire_date'
        ]) AS column_name,
        unnest(['boolean', 'numeric', 'date', 'date']) AS family,
        unnest([
            visit_payment_active, visit_payment_priority, visit_payment_card_issue_date, visit_payment_card_expire_date
        ]) AS bad_value
    FROM t_visit_payment
), trimmed AS (
    SELECT *, regexp_replace(bad_value, (FROM padding), '', 'g') AS bare FROM cells WHERE bad_value <> ''
)
SELECT t_visit_payment_id, column_name, family, bad_value,
    place = min(place) OVER (PARTITION BY t_visit_payment_id) AS is_first
FROM trimmed
WHERE CASE family
    WHEN 'boolean' THEN lower(bare) IN ('t', 'f', 'true', 'false', '0', '1', 'y', 'n', 'yes', 'no')
    WHEN 'numeric' THEN regexp_full_match(bare, (FROM any_decimal)) AND isfinite(try_cast(bare AS DOUBLE))
    ELSE regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND try_cast(left(bare, 10) AS DATE) >= DATE '0001-01-01'
END IS NOT TRUE
