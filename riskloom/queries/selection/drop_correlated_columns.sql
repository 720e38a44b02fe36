-- Each feature's strongest correlation with an earlier one, over the rows that the two share.
WITH features AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_no
    FROM (DESCRIBE SELECT * EXCLUDE (sk_id_curr, target) FROM saved_features)
), cells AS (
    SELECT sk_id_curr, target, column_name, column_no, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE FROM saved_features)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
    JOIN features USING (column_name)
), correlations AS (
    SELECT later.column_name, corr(later.x, earlier.x) AS r
    FROM cells AS later
    JOIN cells AS earlier ON later.sk_id_curr = earlier.sk_id_curr AND earlier.column_no < later.column_no
    WHERE later.x IS NOT NULL AND earlier.x IS NOT NULL
    GROUP BY later.column_name, earlier.column_name
    HAVING min(later.x) < max(later.x) AND min(earlier.x) < max(earlier.x)
)
SELECT column_name, max(abs(r)) AS max_abs_r, coalesce(max_abs_r <= 0.95, true) AS kept
FROM features LEFT JOIN correlations USING (column_name)
GROUP BY column_name
