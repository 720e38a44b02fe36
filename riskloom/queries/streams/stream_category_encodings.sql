-- Counts and encodings per category over the first labelled delivery of each application.
WITH counted AS (
    SELECT * FROM application_feed
    WHERE target IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at, feed_id) = 1
), cells AS (
    SELECT target, column_name, coalesce(level, 'Unknown') AS category
    FROM counted UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
        organization_type
    ))
), counts AS (
    SELECT
        column_name,
        category,
        count(target) AS n,
        count(*) FILTER (target = 1) AS s,
        sum(n) OVER (PARTITION BY column_name) AS all_n,
        sum(s) OVER (PARTITION BY column_name) AS all_s,
        all_s / nullif(all_n, 0) AS prior
    FROM cells
    GROUP BY column_name, category
)
SELECT
    column_name,
    category,
    n AS n_labelled,
    s AS n_defaults,
    if(n < 2, prior, (s + prior) / (n + 1)) AS smoothed_mean,
    if(n < 2, 0, ln(((s + 1) / (all_s + 2)) / ((n - s + 1) / (all_n - all_s + 2)))) AS woe
FROM counts
