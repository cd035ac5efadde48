WITH names AS (
    SELECT column_name FROM (DESCRIBE t_visit) WHERE column_type = 'VARCHAR'
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, value) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM t_visit) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(copies) AS row_count, count(copies) - count(value) AS null_count,
    count(*) FILTER (regexp_replace(value, (FROM white_space), '', 'g') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
    count(*) FILTER (regexp_matches(value, (FROM controls))) AS control_count,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name
