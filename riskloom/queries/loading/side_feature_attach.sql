-- The value of every neighbour file for every application.
WITH entries AS (
    SELECT DISTINCT * FROM side_features WHERE regexp_full_match(file_name, 'neighbors_target_mean_\d+\.csv')
)
SELECT sk_id_curr, file_name[:-5] AS column_name, nullif(feature_value, 'nan'::DOUBLE) AS feature_value
FROM (
    SELECT sk_id_curr, unnest((SELECT list(DISTINCT file_name) FROM entries)) AS file_name
    FROM loan_applications
) LEFT JOIN entries USING (sk_id_curr, file_name)
