-- The one true indicator of each application and category column.
WITH cells AS (
    SELECT sk_id_curr, target, column_name, coalesce(level, 'Unknown') AS category
    FROM loan_applications UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
        organization_type
    ))
), placed AS (
    SELECT *, list_position([
        'name_contract_type', 'code_gender', 'name_income_type', 'name_education_type',
        'name_family_status', 'organization_type'
    ], column_name) AS column_no
    FROM cells
)
SELECT
    sk_id_curr,
    (dense_rank() OVER (ORDER BY column_no, category) - 1)::INTEGER AS indicator_no,
    column_name || '_' || category AS indicator_name
FROM placed
