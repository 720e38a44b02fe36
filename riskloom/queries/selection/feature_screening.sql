-- Numeric application columns and all side files, cleaned and ranked by what they tell about the label.
WITH own AS (
    SELECT column_name, row_number() OVER () AS column_no
    FROM (DESCRIBE SELECT * EXCLUDE (sk_id_curr, target) FROM loan_applications)
    WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
), files AS (
    SELECT
        file_name,
        'side_' || file_name AS column_name,
        (SELECT max(column_no) FROM own) + row_number() OVER (ORDER BY file_name) AS column_no
    FROM (SELECT DISTINCT file_name FROM side_features WHERE file_name IS NOT NULL)
), features AS (
    SELECT column_name, column_no FROM own UNION ALL SELECT column_name, column_no FROM files
), raw_cells AS (
    SELECT target, column_no, try_cast(spelled AS DOUBLE) AS raw
    FROM (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::VARCHAR FROM loan_applications)
    UNPIVOT INCLUDE NULLS (spelled FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
    JOIN own USING (column_name)
    UNION ALL
    SELECT target, column_no, feature_value
    FROM (SELECT sk_id_curr, target, unnest((SELECT list(file_name) FROM files)) AS file_name FROM loan_applications)
    JOIN files USING (file_name)
    LEFT JOIN (SELECT DISTINCT * FROM side_features) USING (file_name, sk_id_curr)
), cells AS (
    SELECT target, column_no, CASE WHEN isfinite(raw) THEN raw END AS found FROM raw_cells
), bounds AS (
    SELECT column_no, quantile_cont(found, 0.001::DOUBLE) AS low, quantile_cont(found, 0.999::DOUBLE) AS high
    FROM cells
    GROUP BY column_no
    HAVING max(abs(found)) > 0.99 * 1.7976931348623157e308
), cleaned AS (
    SELECT target, column_no, CASE WHEN found < low THEN low WHEN found > high THEN high ELSE found END AS x
    FROM cells LEFT JOIN bounds USING (column_no)
), extents AS (
    SELECT column_no, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value FROM cleaned GROUP BY column_no
), binned AS (
    SELECT
        *,
        count(x) OVER (PARTITION BY column_no) AS n,
        rank() OVER (PARTITION BY column_no ORDER BY x NULLS LAST) - 1 AS smaller,
        count(*) OVER (PARTITION BY column_no, x) AS equal,
        CASE WHEN x IS NOT NULL THEN 5 * (2 * smaller + equal) // n END AS bin
    FROM cleaned
    WHERE target IS NOT NULL
), shares AS (
    SELECT
        column_no,
        sum(count(*)) OVER (PARTITION BY column_no) AS total,
        count(*) / total AS joint,
        sum(count(*)) OVER (PARTITION BY column_no, bin) / total AS of_bin,
        sum(count(*)) OVER (PARTITION BY column_no, target) / total AS of_class
    FROM binned
    GROUP BY column_no, bin, target
), scores AS (
    SELECT column_no, round(sum(joint * ln(joint / (of_bin * of_class))), 9) AS score FROM shares GROUP BY column_no
), places AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, column_no)::INTEGER AS place FROM scores
)
SELECT
    column_name,
    low IS NOT NULL AS is_extreme,
    coalesce(n_values, 0) AS n_values,
    min_value,
    max_value,
    score,
    place,
    coalesce(place <= 20, false) AS selected
FROM features
LEFT JOIN bounds USING (column_no)
LEFT JOIN extents USING (column_no)
LEFT JOIN places USING (column_no)
