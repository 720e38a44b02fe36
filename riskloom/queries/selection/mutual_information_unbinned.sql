-- All features ranked by the nearest-neighbour estimate of their mutual information, from all pairs of rows.
WITH features AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_no
    FROM (DESCRIBE SELECT * EXCLUDE (sk_id_curr, target) FROM saved_features)
), finite AS (
    SELECT sk_id_curr, target, column_no, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE FROM saved_features)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
    JOIN features USING (column_name)
), tails AS (
    SELECT column_no, quantile_cont(x, 0.001) AS low, quantile_cont(x, 0.999) AS high
    FROM finite
    GROUP BY column_no
    HAVING max(abs(x)) > 0.99 * 1.7976931348623157e308
), cells AS (
    SELECT sk_id_curr, target, column_no,
        CASE WHEN x IS NULL THEN -999 WHEN x < low THEN low WHEN x > high THEN high ELSE x END AS x
    FROM finite LEFT JOIN tails USING (column_no)
    WHERE target IS NOT NULL
), classes AS (
    SELECT target, count(*) AS n FROM saved_features WHERE target IS NOT NULL GROUP BY target
), radii AS (
    SELECT a.sk_id_curr, target, column_no, a.x, list_max(min(abs(a.x - b.x), 3)) AS r
    FROM cells AS a JOIN cells AS b USING (column_no, target)
    WHERE a.sk_id_curr <> b.sk_id_curr
    GROUP BY ALL
), counts AS (
    SELECT a.sk_id_curr, a.target, column_no, count(*) FILTER (a.target = b.target) - 1 AS k, count(*) - 1 AS m
    FROM radii AS a JOIN cells AS b USING (column_no)
    WHERE abs(a.x - b.x) <= r
    GROUP BY ALL
), digamma AS (
    -- Without Euler's constant, which cancels out.
    SELECT i, sum(1 / i) OVER (ORDER BY i) - 1 / i AS psi
    FROM (SELECT row_number() OVER () AS i FROM saved_features WHERE target IS NOT NULL)
), scores AS (
    SELECT column_no,
        greatest(round((SELECT max(psi) FROM digamma) + avg(of_k.psi - of_n.psi - of_m.psi), 9), 0) AS score
    FROM counts
    JOIN classes USING (target)
    JOIN digamma AS of_k ON of_k.i = k
    JOIN digamma AS of_n ON of_n.i = n
    JOIN digamma AS of_m ON of_m.i = m
    WHERE (SELECT count(*) FROM classes WHERE n >= 2) = 2
    GROUP BY column_no
)
SELECT column_name, score, row_number() OVER (ORDER BY score DESC, column_no)::INTEGER AS place, place <= 20 AS selected
FROM scores JOIN features USING (column_no)
