-- All stored applications, and the first delivery of every other one.
SELECT *, 'stored' AS origin FROM loan_applications
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id, sent_at, received_at), 'feed' AS origin
FROM application_feed ANTI JOIN loan_applications USING (sk_id_curr)
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at, feed_id) = 1
