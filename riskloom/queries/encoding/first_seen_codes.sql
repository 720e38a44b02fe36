-- Region ratings, numbered by the lowest id that has each.
SELECT sk_id_curr, coalesce(code, -1)::INTEGER AS region_id
FROM loan_applications LEFT JOIN (
    SELECT region_rating_client, row_number() OVER (ORDER BY min(sk_id_curr)) - 1 AS code
    FROM loan_applications
    WHERE region_rating_client IS NOT NULL
    GROUP BY region_rating_client
) USING (region_rating_client)
