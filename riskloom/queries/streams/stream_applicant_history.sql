-- Each applicant's totals over all deliveries.
WITH linked AS (
    SELECT
        *,
        days_birth - days_registration AS gap_1,
        days_registration - days_id_publish AS gap_2,
        (days_id_publish - nullif(days_employed, 365243))::DOUBLE AS gap_3,
        CASE WHEN gap_1 + gap_2 + gap_3 IS NOT NULL AND code_gender || name_education_type IS NOT NULL
            THEN (gap_1, gap_2, gap_3, code_gender, name_education_type)
        END AS applicant
    FROM application_feed
)
SELECT
    gap_1 AS days_birth_m_days_registration,
    gap_2 AS days_registration_m_days_id_publish,
    gap_3 AS days_id_publish_m_days_employed,
    code_gender,
    name_education_type,
    count(DISTINCT sk_id_curr) AS n_applications,
    min(amt_credit) AS user_min_credit_amount,
    max(amt_credit) AS user_max_credit_amount,
    max(days_registration) - min(days_registration) AS user_days_difference
FROM linked
WHERE applicant IS NOT NULL
GROUP BY ALL
