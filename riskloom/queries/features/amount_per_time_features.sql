-- Amounts against spans of time. The no-job sentinel counts as a number.
SELECT
    sk_id_curr,
    annuity / (1 + abs(days_employed)) AS weighted_annuity,
    credit / (1 + abs(days_employed)) AS weighted_credit,
    weighted_credit AS credit_per_employed_day,
    income / (1 + abs(days_employed)) AS income_per_employed_day,
    credit / nullif(-days_birth, 0) AS credit_to_birth_ratio,
    credit / nullif(-days_employed, 0) AS credit_to_employed_ratio,
    income / nullif(-days_birth, 0) AS income_to_birth_ratio,
    income / nullif(-days_employed, 0) AS income_to_employed_ratio,
    credit / nullif(days_id_publish / 365, 0) AS credit_year_id,
    credit / nullif(days_registration / 365, 0) AS credit_year_registration,
    days_birth / 365 + credit / nullif(annuity, 0) AS annuity_length_birth,
    credit / nullif(annuity, 0) / nullif(days_id_publish / 365, 0) AS annuity_length_id_publish
FROM (
    SELECT
        *, amt_income_total AS income, amt_credit AS credit, amt_annuity AS annuity
    FROM loan_applications
)
