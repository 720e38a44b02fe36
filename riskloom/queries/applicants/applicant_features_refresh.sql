-- The rows of a full rebuild that are new or belong to an applicant with a new row.
WITH merged AS (
    SELECT *, false AS is_new FROM loan_applications
    UNION ALL BY NAME
    SELECT *, true AS is_new
    FROM application_feed ANTI JOIN loan_applications USING (sk_id_curr)
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at, feed_id) = 1
), linked AS (
    SELECT
        *,
        days_birth - days_registration AS gap_1,
        days_registration - days_id_publish AS gap_2,
        (days_id_publish - nullif(days_employed, 365243))::DOUBLE AS gap_3,
        CASE WHEN gap_1 + gap_2 + gap_3 IS NOT NULL AND code_gender || name_education_type IS NOT NULL
            THEN (gap_1, gap_2, gap_3, code_gender, name_education_type)
        END AS applicant
    FROM merged
), people AS (
    SELECT
        applicant,
        bool_or(is_new) AS touched,
        count(*) AS user_max_concurrent_loans,
        max(amt_credit) AS user_max_credit_amount,
        CASE WHEN count(target) >= 2 THEN avg(target) END AS user_target_mean
    FROM linked
    GROUP BY applicant
)
SELECT
    sk_id_curr,
    is_new,
    user_max_concurrent_loans,
    if(applicant IS NULL, NULL, row_number() OVER (PARTITION BY applicant ORDER BY sk_id_curr)) AS dup_count,
    user_max_credit_amount,
    user_target_mean
FROM linked LEFT JOIN people USING (applicant)
WHERE is_new OR touched
