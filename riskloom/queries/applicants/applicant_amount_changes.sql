-- How amounts vary within each applicant.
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
        amt_credit / nullif(amt_income_total, 0) AS debt_to_income_ratio,
        amt_credit / nullif(amt_goods_price, 0) AS credit_utilization
    FROM linked
), people AS (
    SELECT
        applicant,
        max(amt_credit) AS user_max_credit_amount,
        min(amt_credit) AS user_min_credit_amount,
        max(ext_source_1) - min(ext_source_1) AS user_credit_score_change,
        max(debt_to_income_ratio) - min(debt_to_income_ratio) AS user_debt_to_income_ratio_change,
        max(credit_utilization) - min(credit_utilization) AS user_credit_utilization_change,
        (max(amt_credit) - min(amt_credit)) / nullif(min(amt_credit), 0) AS user_credit_amount_change,
        (max(amt_income_total) - min(amt_income_total)) / nullif(min(amt_income_total), 0) AS user_income_change,
        (max(amt_goods_price) - min(amt_goods_price)) / nullif(min(amt_goods_price), 0) AS user_collateral_value_change
    FROM derived
    GROUP BY applicant
)
SELECT
    sk_id_curr,
    debt_to_income_ratio,
    credit_utilization,
    user_max_credit_amount,
    user_min_credit_amount,
    amt_credit / nullif(user_max_credit_amount, 0) AS credit_limit_utilization,
    user_credit_score_change,
    user_debt_to_income_ratio_change,
    user_credit_utilization_change,
    user_credit_amount_change,
    user_income_change,
    user_collateral_value_change
FROM derived LEFT JOIN people USING (applicant)
