-- All applicant features.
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
        amt_credit / nullif(amt_goods_price, 0) AS credit_utilization,
        (floor((-days_registration % 365 + 365) % 365 / 30) + 1)::INTEGER AS application_month,
        if(name_contract_type IS NULL, NULL, dense_rank() OVER (ORDER BY name_contract_type) - 1)::INTEGER
            AS name_contract_type_encoded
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
        (max(amt_goods_price) - min(amt_goods_price)) / nullif(min(amt_goods_price), 0) AS user_collateral_value_change,
        count(*) AS user_max_concurrent_loans,
        count(*) - 1 AS user_payment_history_improvement,
        max(days_registration) - min(days_registration) AS user_days_difference,
        count(*) / nullif(user_days_difference, 0) AS user_application_frequency,
        if(count(*) = 1, 0, user_days_difference / (count(*) - 1)) AS user_avg_time_between_applications,
        (max(days_employed) - min(days_employed))::DOUBLE AS user_employment_duration_change,
        if(count(*) = 1, 0, (last(amt_credit ORDER BY sk_id_curr) - first(amt_credit ORDER BY sk_id_curr))
            / nullif(max(amt_credit), 0)) AS user_credit_limit_utilization_trend,
        count(DISTINCT organization_type) AS user_employment_stability,
        count(DISTINCT name_contract_type) AS user_loan_purpose_diversity,
        count(DISTINCT application_month) AS user_seasonal_application_pattern,
        CASE WHEN count(target) >= 2 THEN avg(target) END AS user_target_mean
    FROM derived
    GROUP BY applicant
)
SELECT
    sk_id_curr,
    target,
    gap_1 AS days_birth_m_days_registration,
    gap_2 AS days_registration_m_days_id_publish,
    gap_3 AS days_id_publish_m_days_employed,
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
    user_collateral_value_change,
    user_max_concurrent_loans,
    user_payment_history_improvement,
    user_days_difference,
    user_application_frequency,
    user_avg_time_between_applications,
    user_employment_duration_change,
    if(applicant IS NULL, NULL, row_number() OVER (PARTITION BY applicant ORDER BY sk_id_curr) - 1)
        AS user_previous_applications_count,
    user_previous_applications_count + 1 AS dup_count,
    user_credit_limit_utilization_trend,
    application_month,
    name_contract_type_encoded,
    user_employment_stability,
    user_loan_purpose_diversity,
    user_seasonal_application_pattern,
    user_target_mean
FROM derived LEFT JOIN people USING (applicant)
