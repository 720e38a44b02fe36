-- The number and timing of each applicant's rows.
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
        count(*) AS user_max_concurrent_loans,
        count(*) - 1 AS user_payment_history_improvement,
        max(days_registration) - min(days_registration) AS user_days_difference,
        count(*) / nullif(user_days_difference, 0) AS user_application_frequency,
        if(count(*) = 1, 0, user_days_difference / (count(*) - 1)) AS user_avg_time_between_applications,
        (max(days_employed) - min(days_employed))::DOUBLE AS user_employment_duration_change
    FROM linked
    GROUP BY applicant
)
SELECT
    sk_id_curr,
    user_max_concurrent_loans,
    user_payment_history_improvement,
    user_days_difference,
    user_application_frequency,
    user_avg_time_between_applications,
    user_employment_duration_change
FROM linked LEFT JOIN people USING (applicant)
