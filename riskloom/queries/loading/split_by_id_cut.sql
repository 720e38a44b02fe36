-- The two sides of the id cut, by whether a row is labelled.
SELECT
    CASE WHEN sk_id_curr < 171202 THEN 'train' ELSE 'test' END AS split_name,
    target IS NOT NULL AS labelled,
    count(*) AS n_rows,
    count(*) FILTER (target = 1) AS n_defaults,
    min(sk_id_curr) AS min_id,
    max(sk_id_curr) AS max_id
FROM loan_applications
GROUP BY ALL
