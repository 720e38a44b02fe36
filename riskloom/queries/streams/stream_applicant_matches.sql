-- Per UTC day, the deliveries whose applicant is among the stored applications.
WITH both_tables AS (
    SELECT * FROM loan_applications
    UNION ALL BY NAME
    SELECT DISTINCT * FROM application_feed
), linked AS (
    SELECT
        *,
        days_birth - days_registration AS gap_1,
        days_registration - days_id_publish AS gap_2,
        (days_id_publish - nullif(days_employed, 365243))::DOUBLE AS gap_3,
        CASE WHEN gap_1 + gap_2 + gap_3 IS NOT NULL AND code_gender || name_education_type IS NOT NULL
            THEN (gap_1, gap_2, gap_3, code_gender, name_education_type)
        END AS applicant
    FROM both_tables
), people AS (
    SELECT applicant, count(*) AS stored_rows, CASE WHEN count(target) >= 2 THEN avg(target) END AS rate
    FROM linked
    WHERE feed_id IS NULL
    GROUP BY applicant
)
SELECT
    make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
    count(*) AS n_deliveries,
    count(stored_rows) AS n_known,
    count(rate) AS n_matched,
    avg(rate) AS mean_user_target
FROM linked LEFT JOIN people USING (applicant)
WHERE sent_at IS NOT NULL
GROUP BY sent_day
