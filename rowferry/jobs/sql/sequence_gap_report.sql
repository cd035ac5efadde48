WITH numbers AS (
    SELECT DISTINCT target_table, CASE
        WHEN target_table NOT IN ('drugusage', 'rcpt_print') THEN row_id
        WHEN regexp_full_match(row_code, '[0-9]{1,18}') THEN row_code::BIGINT
    END AS number
    FROM target_row WHERE number IS NOT NULL
)
SELECT target_table, number + 1 AS gap_from, following_number - 1 AS gap_to, following_number - number - 1 AS gap_size
FROM (SELECT *, lead(number) OVER (PARTITION BY target_table ORDER BY number) AS following_number FROM numbers)
WHERE following_number - number > 1
