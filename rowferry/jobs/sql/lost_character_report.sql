SELECT column_name, printf('U+%04X', unicode(lost)) AS code_point, count(*) AS occurrences
FROM (SELECT column_name, unnest(regexp_extract_all(text, (FROM not_windows_874))) AS lost FROM free_texts)
GROUP BY ALL
