SELECT *, row_number() OVER (stratum ORDER BY sha256('audit-1:' || key1))::INT AS sample_no,
    count(*) OVER stratum AS stratum_keys
FROM (
    SELECT DISTINCT target_table, date_trunc('month', row_date)::DATE AS row_month, key1
    FROM target_row WHERE key1 IS NOT NULL
)
WINDOW stratum AS (PARTITION BY target_table, row_month)
QUALIFY sample_no <= 20
