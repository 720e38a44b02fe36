-- The narrowest type that fits every value of each column of each file.
WITH split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM application_lines
    WHERE line_text <> ''
), headers AS (
    SELECT file_name, fields AS names FROM split WHERE line_no = 1
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM split JOIN headers USING (file_name)
    WHERE line_no <> 1 AND len(fields) = len(names)
)
SELECT
    file_name,
    column_no::INTEGER AS column_no,
    column_name,
    count(field) AS n_values,
    CASE
        WHEN count(field) = 0 THEN 'double'
        WHEN bool_and(regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
LEFT JOIN (SELECT * FROM cells WHERE field NOT IN ('', 'NA', 'NaN')) USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
