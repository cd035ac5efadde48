WITH lengths AS (
    SELECT column_name, length(regexp_replace(text, (FROM not_windows_874), '', 'g')) AS size FROM free_texts
), limits(column_name, max_len) AS (
    VALUES ('symptom', 100), ('cc', 120), ('hpi', 250), ('app_cause', 60), ('lab_order_result', 50)
)
SELECT column_name, max_len, count(size) AS value_count, count(*) FILTER (size > max_len) AS cut_count,
    coalesce(sum(size - max_len) FILTER (size > max_len), 0)::BIGINT AS lost_chars, max(size)::INT AS longest
FROM limits LEFT JOIN lengths USING (column_name) GROUP BY ALL
