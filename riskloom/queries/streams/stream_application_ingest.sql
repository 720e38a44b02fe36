-- The first delivery of each application.
SELECT * EXCLUDE (feed_id, sent_at, received_at), feed_id
FROM application_feed
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at, feed_id) = 1
