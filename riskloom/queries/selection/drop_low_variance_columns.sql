-- Each feature's population variance.
WITH features AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_no
    FROM (DESCRIBE SELECT * EXCLUDE (sk_id_curr, target) FROM saved_features)
), cells AS (
    SELECT sk_id_curr, target, column_name, column_no, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE FROM saved_features)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
    JOIN features USING (column_name)
)
SELECT
    column_name,
    count(x) AS n_values,
    if(min(x) = max(x), 0, var_pop(x)) AS pop_variance,
    coalesce(pop_variance > 0.01, false) AS kept
FROM features LEFT JOIN cells USING (column_name)
GROUP BY column_name
