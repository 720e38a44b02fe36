-- Each row's place among its applicant's rows, and the trend of their credit.
WITH linked AS (
    SELECT
        *,
        days_birth - days_registration AS gap_1,
        days_registration - days_id_publish AS gap_2,
        (days_id_publish - nullif(days_employed, 365243))::DOUBLE AS gap_3,
        CASE WHEN gap_1 + gap_2 + gap_3 IS NOT NULL AND code_gender || name_education_type IS NOT NULL
            THEN (gap_1, gap_2, gap_3, code_gender, name_education_type)
        END AS applicant
    FROM loan_applications
), people AS (
    SELECT
        applicant,
        if(count(*) = 1, 0, (last(amt_credit ORDER BY sk_id_curr) - first(amt_credit ORDER BY sk_id_curr))
            / nullif(max(amt_credit), 0)) AS user_credit_limit_utilization_trend
    FROM linked
    GROUP BY applicant
)
SELECT
    sk_id_curr,
    if(applicant IS NULL, NULL, row_number() OVER (PARTITION BY applicant ORDER BY sk_id_curr) - 1)
        AS user_previous_applications_count,
    user_previous_applications_count + 1 AS dup_count,
    user_credit_limit_utilization_trend
FROM linked LEFT JOIN people USING (applicant)
