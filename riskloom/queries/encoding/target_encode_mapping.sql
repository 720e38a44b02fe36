-- Each category's default rate, shrunk toward the overall rate.
WITH cells AS (
    SELECT sk_id_curr, target, column_name, coalesce(level, 'Unknown') AS category
    FROM loan_applications UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
        organization_type
    ))
), counts AS (
    SELECT
        column_name,
        category,
        count(target) AS n,
        count(*) FILTER (target = 1) AS s,
        sum(n) OVER (PARTITION BY column_name) AS all_n,
        sum(s) OVER (PARTITION BY column_name) AS all_s,
        all_s / nullif(all_n, 0) AS prior
    FROM cells
    GROUP BY column_name, category
)
SELECT
    column_name,
    category,
    n AS n_labelled,
    s AS n_defaults,
    if(n = 0, prior, prior + (s / n - prior) / (1 + exp(-(n - 20) / 10))) AS target_encoded
FROM counts
