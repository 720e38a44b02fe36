-- For each feature, the leftmost earlier one that it equals in every row.
WITH features AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_no
    FROM (DESCRIBE SELECT * EXCLUDE (sk_id_curr, target) FROM saved_features)
), cells AS (
    SELECT sk_id_curr, target, column_name, column_no, nullif(raw, 'nan'::DOUBLE) AS x
    FROM (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE FROM saved_features)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
    JOIN features USING (column_name)
), unequal_pairs AS (
    SELECT DISTINCT later.column_name, earlier.column_name AS twin, earlier.column_no AS twin_no
    FROM cells AS later
    JOIN cells AS earlier ON later.sk_id_curr = earlier.sk_id_curr AND earlier.column_no < later.column_no
    WHERE later.x IS DISTINCT FROM earlier.x
), equal_pairs AS (
    SELECT later.column_name, earlier.column_name AS twin, earlier.column_no AS twin_no
    FROM features AS later JOIN features AS earlier ON earlier.column_no < later.column_no
    EXCEPT
    SELECT * FROM unequal_pairs
)
SELECT column_name, column_no, arg_min(twin, twin_no) AS duplicate_of, duplicate_of IS NULL AS kept
FROM features LEFT JOIN equal_pairs USING (column_name)
GROUP BY column_name, column_no
