-- The first of four stages that drops each numeric column.
WITH texts AS (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (
        sk_id_curr, target, name_contract_type, code_gender, name_income_type, name_education_type,
        name_family_status, organization_type
    ))::VARCHAR
    FROM loan_applications
), cells AS (
    SELECT
        sk_id_curr, column_name, column_no,
        try_cast(regexp_extract(raw, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS x
    FROM texts UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE sk_id_curr)))
    JOIN (SELECT column_name, row_number() OVER () AS column_no FROM (DESCRIBE loan_applications))
        USING (column_name)
), pairs AS (
    SELECT later.column_name, earlier.column_name AS rival, later.x, earlier.x AS y
    FROM cells AS later
    JOIN cells AS earlier ON later.sk_id_curr = earlier.sk_id_curr AND earlier.column_no < later.column_no
), duplicates AS (
    SELECT column_name FROM pairs GROUP BY column_name, rival HAVING bool_and(x IS NOT DISTINCT FROM y)
), correlated AS (
    SELECT column_name
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL AND rival NOT IN (FROM duplicates)
    GROUP BY column_name, rival
    HAVING min(x) < max(x) AND min(y) < max(y) AND abs(corr(x, y)) > 0.95
)
SELECT column_name, CASE
    WHEN count(x) = 0 THEN 'empty'
    WHEN column_name IN (FROM duplicates) THEN 'duplicate'
    WHEN column_name IN (FROM correlated) THEN 'correlated'
    WHEN var_pop(x) <= 0.01 THEN 'low_variance'
    ELSE 'kept'
END AS verdict
FROM (DESCRIBE SELECT * EXCLUDE (sk_id_curr) FROM texts) LEFT JOIN cells USING (column_name)
GROUP BY column_name
