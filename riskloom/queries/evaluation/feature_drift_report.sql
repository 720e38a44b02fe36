-- How far each column of the unlabelled and the newly delivered applications has shifted from the labelled ones.
WITH sides AS (
    SELECT CASE WHEN target IS NULL THEN 'test' ELSE 'base' END AS side, * EXCLUDE (sk_id_curr, target)
    FROM loan_applications
    UNION ALL BY NAME
    SELECT 'feed' AS side, * EXCLUDE (feed_id, sent_at, received_at, sk_id_curr, target)
    FROM application_feed
    WHERE sk_id_curr NOT IN (SELECT sk_id_curr FROM loan_applications)
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at, feed_id) = 1
), cells AS (
    SELECT side, column_name,
        CASE WHEN column_type = 'VARCHAR' THEN raw END AS level,
        CASE WHEN column_type <> 'VARCHAR' THEN raw::DOUBLE END AS x
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE side)))
    JOIN (DESCRIBE loan_applications) USING (column_name)
), counted AS (
    SELECT batch_name, column_name, level, x,
        count(*) FILTER (side = 'base') AS in_base, count(*) FILTER (side <> 'base') AS in_batch
    FROM cells JOIN (SELECT DISTINCT side AS batch_name FROM sides WHERE side <> 'base') ON side IN ('base', batch_name)
    WHERE EXISTS (FROM sides WHERE side = 'base')
    GROUP BY ALL
), ranked AS (
    SELECT *,
        sum(in_base) OVER whole AS n,
        sum(in_base) OVER up_to - in_base AS below,
        (below + in_base) / nullif(n, 0) - sum(in_batch) OVER up_to / nullif(sum(in_batch) OVER whole, 0) AS gap
    FROM counted
    WINDOW whole AS (PARTITION BY batch_name, column_name, x IS NULL), up_to AS (whole ORDER BY x)
), bins AS (
    SELECT batch_name, column_name,
        CASE WHEN x IS NULL THEN level ELSE (5 * (2 * below + in_base) // greatest(n, 1))::VARCHAR END AS bin,
        sum(in_base) AS base_rows, sum(in_batch) AS batch_rows, max(abs(gap)) FILTER (x IS NOT NULL) AS widest
    FROM ranked
    GROUP BY ALL
), shares AS (
    SELECT *,
        (base_rows + 0.5e0) / sum(base_rows + 0.5e0) OVER (PARTITION BY batch_name, column_name) AS p,
        (batch_rows + 0.5e0) / sum(batch_rows + 0.5e0) OVER (PARTITION BY batch_name, column_name) AS q
    FROM bins
)
SELECT
    batch_name,
    column_name,
    coalesce(sum(base_rows) FILTER (bin IS NULL), 0) / sum(base_rows) AS base_null_share,
    coalesce(sum(batch_rows) FILTER (bin IS NULL), 0) / sum(batch_rows) AS batch_null_share,
    round(sum((q - p) * ln(q / p)), 9) AS stability_index,
    round(max(widest), 9) AS max_cdf_gap
FROM shares
GROUP BY batch_name, column_name
