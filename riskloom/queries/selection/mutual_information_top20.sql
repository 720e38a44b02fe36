-- The features whose tenths by rank tell most about the label.
WITH features AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_no
    FROM (DESCRIBE SELECT * EXCLUDE (sk_id_curr, target) FROM saved_features)
), cells AS (
    SELECT sk_id_curr, target, column_name, column_no, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE FROM saved_features)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
    JOIN features USING (column_name)
    WHERE target IS NOT NULL
), binned AS (
    SELECT
        *,
        count(x) OVER (PARTITION BY column_no) AS n,
        rank() OVER (PARTITION BY column_no ORDER BY x NULLS LAST) - 1 AS smaller,
        count(*) OVER (PARTITION BY column_no, x) AS equal,
        CASE WHEN x IS NOT NULL THEN 5 * (2 * smaller + equal) // n END AS bin
    FROM cells
), shares AS (
    SELECT
        column_name,
        column_no,
        sum(count(*)) OVER (PARTITION BY column_no) AS total,
        count(*) / total AS joint,
        sum(count(*)) OVER (PARTITION BY column_no, bin) / total AS of_bin,
        sum(count(*)) OVER (PARTITION BY column_no, target) / total AS of_class
    FROM binned
    GROUP BY column_name, column_no, bin, target
), scores AS (
    SELECT column_name, column_no, round(sum(joint * ln(joint / (of_bin * of_class))), 9) AS score
    FROM shares
    GROUP BY ALL
)
SELECT column_name, row_number() OVER (ORDER BY score DESC, column_no)::INTEGER AS place, score
FROM scores
QUALIFY place <= 20
