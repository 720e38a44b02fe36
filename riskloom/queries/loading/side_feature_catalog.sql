-- The neighbour files in load order, with their coverage of the applications.
WITH entries AS (
    SELECT DISTINCT * FROM side_features WHERE regexp_full_match(file_name, 'neighbors_target_mean_\d+\.csv')
)
SELECT
    file_name,
    regexp_extract(file_name, '\d+')::BIGINT AS k,
    file_name[:-5] AS column_name,
    row_number() OVER (ORDER BY k, file_name)::INTEGER AS load_order,
    count(*) AS n_ids,
    count(*) - count(known.sk_id_curr) AS n_unknown,
    (SELECT count(*) FROM loan_applications) - count(known.sk_id_curr) AS n_uncovered
FROM entries LEFT JOIN loan_applications AS known ON entries.sk_id_curr = known.sk_id_curr
GROUP BY file_name
