-- Side features without infinities; the tails of a file that comes near overflow are clipped.
WITH entries AS (
    SELECT DISTINCT file_name, sk_id_curr, CASE WHEN isfinite(feature_value) THEN feature_value END AS x
    FROM side_features
), files AS (
    SELECT
        file_name,
        coalesce(max(abs(x)) > 0.99 * 1.7976931348623157e308, false) AS is_extreme,
        quantile_cont(x, 0.001::DOUBLE) AS low,
        quantile_cont(x, 0.999::DOUBLE) AS high
    FROM entries
    GROUP BY file_name
)
SELECT
    file_name,
    sk_id_curr,
    CASE WHEN is_extreme AND x < low THEN low WHEN is_extreme AND x > high THEN high ELSE x END AS feature_value,
    is_extreme
FROM entries JOIN files USING (file_name)
