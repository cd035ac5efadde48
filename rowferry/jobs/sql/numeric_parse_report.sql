WITH vitals AS (
    SELECT unnest(vital_signs, recursive := true) FROM t_visit
), case_mixes AS (
    SELECT unnest(drgs, recursive := true) FROM t_visit
), texts AS (
    SELECT unnest(['weight', 'height', 'temperature', 'bmi']) AS measure,
        unnest([visit_vital_sign_weight, visit_vital_sign_height, visit_vital_sign_temperature, visit_vital_sign_bmi])
            AS text
    FROM vitals
    UNION ALL
    SELECT unnest(['rw', 'wtlos', 'ot', 'adjrw']), unnest([rw, wtlos, ot, adjrw]) FROM case_mixes
), classed AS (
    SELECT measure, trim(text, ' ') AS bare, try_cast(bare AS DOUBLE) AS number, CASE
        WHEN coalesce(bare, '') = '' THEN 'blank'
        WHEN (regexp_full_match(bare, (FROM any_decimal)) AND isfinite(number)) IS NOT TRUE THEN 'junk'
        WHEN regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?') THEN 'strict'
        ELSE 'lenient'
    END AS class
    FROM texts
)
SELECT measure, count(*) FILTER (class = 'blank') AS blank_count, count(*) FILTER (class = 'strict') AS strict_count,
    count(*) FILTER (class = 'lenient') AS lenient_count, count(*) FILTER (class = 'junk') AS junk_count,
    min(number) FILTER (class <> 'junk') AS min_value, max(number) FILTER (class <> 'junk') AS max_value
FROM unnest(['weight', 'height', 'temperature', 'bmi', 'rw', 'wtlos', 'ot', 'adjrw']) names(measure)
LEFT JOIN classed USING (measure)
GROUP BY measure
