-- What became of the lines of each file.
WITH split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM application_lines
    WHERE line_text <> ''
), headers AS (
    SELECT file_name, fields AS names FROM split WHERE line_no = 1
), body AS (
    SELECT *, coalesce(len(fields) = len(names), false) AS well_shaped
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1
), cells AS (
    SELECT file_name, line_no, column_name, column_type, field
    FROM (
        SELECT file_name, line_no, lower(unnest(names)) AS column_name, unnest(fields) AS field
        FROM body WHERE well_shaped
    ) JOIN (DESCRIBE loan_applications) USING (column_name)
    WHERE field NOT IN ('', 'NA', 'NaN')
), valid AS (
    SELECT file_name, line_no, max(try_cast(field AS BIGINT)) FILTER (column_name = 'sk_id_curr') AS id
    FROM cells
    GROUP BY file_name, line_no
    HAVING count(*) FILTER (column_name IN ('sk_id_curr', 'days_birth', 'days_registration')) = 3
        AND bool_and(coalesce(CASE
            WHEN column_type = 'VARCHAR' THEN true
            WHEN column_type = 'DOUBLE' THEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(field AS DOUBLE))
            WHEN NOT regexp_full_match(field, '[+-]?\d+') THEN false
            WHEN column_name = 'target' THEN try_cast(field AS INTEGER) IN (0, 1)
            WHEN column_type = 'INTEGER' THEN try_cast(field AS INTEGER) IS NOT NULL
            ELSE try_cast(field AS BIGINT) IS NOT NULL
        END, false))
), ranked AS (
    SELECT file_name, line_no, row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) AS occurrence
    FROM valid
)
SELECT
    file_name,
    count(well_shaped) AS n_lines,
    count(*) FILTER (NOT well_shaped) AS n_bad_shape,
    count(*) FILTER (well_shaped AND occurrence IS NULL) AS n_bad_value,
    count(*) FILTER (occurrence > 1) AS n_repeated,
    count(*) FILTER (occurrence = 1) AS n_kept
FROM (SELECT DISTINCT file_name FROM application_lines)
LEFT JOIN body USING (file_name)
LEFT JOIN ranked USING (file_name, line_no)
GROUP BY file_name
