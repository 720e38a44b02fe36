-- The default rate of applicants with at least two labelled rows.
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
        CASE WHEN count(target) >= 2 THEN avg(target) END AS user_target_mean
    FROM linked
    GROUP BY applicant
)
SELECT
    sk_id_curr,
    user_target_mean
FROM linked LEFT JOIN people USING (applicant)
