-- The number of distinct values within each applicant.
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
), derived AS (
    SELECT
        *,
        (floor((-days_registration % 365 + 365) % 365 / 30) + 1)::INTEGER AS application_month,
        if(name_contract_type IS NULL, NULL, dense_rank() OVER (ORDER BY name_contract_type) - 1)::INTEGER
            AS name_contract_type_encoded
    FROM linked
), people AS (
    SELECT
        applicant,
        count(DISTINCT organization_type) AS user_employment_stability,
        count(DISTINCT name_contract_type) AS user_loan_purpose_diversity,
        count(DISTINCT application_month) AS user_seasonal_application_pattern
    FROM derived
    GROUP BY applicant
)
SELECT
    sk_id_curr,
    application_month,
    name_contract_type_encoded,
    user_employment_stability,
    user_loan_purpose_diversity,
    user_seasonal_application_pattern
FROM derived LEFT JOIN people USING (applicant)
