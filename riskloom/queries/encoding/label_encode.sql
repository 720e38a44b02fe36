-- Each category's position in its column's sorted vocabulary.
WITH cells AS (
    SELECT sk_id_curr, target, column_name, coalesce(level, 'Unknown') AS category
    FROM loan_applications UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
        organization_type
    ))
), coded AS (
    SELECT *, (dense_rank() OVER (PARTITION BY column_name ORDER BY category) - 1)::INTEGER AS label FROM cells
)
SELECT
    sk_id_curr,
    max(label) FILTER (column_name = 'name_contract_type') AS name_contract_type_label,
    max(label) FILTER (column_name = 'code_gender') AS code_gender_label,
    max(label) FILTER (column_name = 'name_income_type') AS name_income_type_label,
    max(label) FILTER (column_name = 'name_education_type') AS name_education_type_label,
    max(label) FILTER (column_name = 'name_family_status') AS name_family_status_label,
    max(label) FILTER (column_name = 'organization_type') AS organization_type_label
FROM coded
GROUP BY sk_id_curr
