-- Labelled rows that share their identifying values with another one; here null equals null.
SELECT
    sk_id_curr,
    target,
    count(*) OVER (PARTITION BY gap_1, gap_2, gap_3, code_gender, name_education_type) AS n_alike,
    gap_1 + gap_2 + gap_3 IS NULL OR code_gender || name_education_type IS NULL AS incomplete
FROM (
    SELECT
        *,
        days_birth - days_registration AS gap_1,
        days_registration - days_id_publish AS gap_2,
        days_id_publish - nullif(days_employed, 365243) AS gap_3
    FROM loan_applications
    WHERE target IS NOT NULL
)
QUALIFY n_alike >= 2
