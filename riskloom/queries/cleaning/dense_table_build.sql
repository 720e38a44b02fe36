-- Every cell of the dense table: outliers to the median, clipped, scaled, and filled by batch.
WITH doubles AS (
    SELECT
        sk_id_curr,
        if(target IS NULL, 'test', 'train') AS split_name,
        (row_number() OVER (ORDER BY sk_id_curr) - 1) // 500 AS batch_no,
        COLUMNS(* EXCLUDE (sk_id_curr, target, past_arrears))::DOUBLE
    FROM saved_features
), cells AS (
    SELECT
        *,
        CASE WHEN isfinite(raw) THEN raw END AS x,
        feature_name IN (SELECT column_name FROM (DESCRIBE saved_features) WHERE column_type = 'BOOLEAN') AS is_flag
    FROM doubles UNPIVOT INCLUDE NULLS (
        raw FOR feature_name IN (COLUMNS(* EXCLUDE (sk_id_curr, split_name, batch_no)))
    )
), replaced AS (
    SELECT *, if(abs(x - mean) > 3 * std, middle, x) AS y
    FROM cells JOIN (
        SELECT feature_name, avg(x) AS mean, stddev_pop(x) AS std, median(x) AS middle
        FROM cells GROUP BY feature_name HAVING count(x) > 0
    ) USING (feature_name)
), clipped AS (
    SELECT *, CASE WHEN y < q1 - reach THEN q1 - reach WHEN y > q3 + reach THEN q3 + reach ELSE y END AS z
    FROM replaced JOIN (
        SELECT feature_name, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3, 1.5 * (q3 - q1) AS reach
        FROM replaced GROUP BY feature_name
    ) USING (feature_name)
), scaled AS (
    SELECT *, CASE WHEN is_flag THEN x WHEN is_constant THEN z - z ELSE (z - centre) / unit END AS value
    FROM clipped JOIN (
        SELECT feature_name, favg(z) AS centre, stddev_pop(z) AS unit, min(z) = max(z) AS is_constant
        FROM clipped GROUP BY feature_name
    ) USING (feature_name)
), filled AS (
    SELECT *, coalesce(value, avg(value) OVER (PARTITION BY feature_name, batch_no), 0) AS complete FROM scaled
)
SELECT
    sk_id_curr,
    feature_name,
    split_name,
    CASE WHEN is_flag THEN if(complete > 0.5, 1, 0) WHEN abs(complete) < 1e-9 THEN 0 ELSE complete END
        AS feature_value
FROM filled
