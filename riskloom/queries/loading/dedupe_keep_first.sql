-- The first delivery of each application, and the number of its deliveries.
SELECT
    * EXCLUDE (feed_id, sent_at, received_at),
    feed_id,
    count(DISTINCT feed_id) OVER (PARTITION BY sk_id_curr) AS n_deliveries
FROM application_feed
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at, feed_id) = 1
