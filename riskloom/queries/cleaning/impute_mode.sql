-- Gaps filled with the column's commonest value.
WITH cells AS (
    SELECT sk_id_curr, feature, level
    FROM loan_applications UNPIVOT INCLUDE NULLS (level FOR feature IN (
        name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
        organization_type
    ))
), table_modes AS (
    SELECT DISTINCT ON (feature) feature, level AS table_mode
    FROM cells
    WHERE level IS NOT NULL
    GROUP BY feature, level
    ORDER BY count(*) DESC, level
), results AS (
    SELECT sk_id_curr, feature, coalesce(level, table_mode) AS filled
    FROM cells LEFT JOIN table_modes USING (feature)
)
SELECT * FROM results PIVOT (first(filled) FOR feature IN (
    name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
    organization_type
))
