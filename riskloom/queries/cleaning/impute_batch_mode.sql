-- Gaps filled with the commonest value of their batch of 500, or else of the table.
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
), batches AS (
    SELECT sk_id_curr, (row_number() OVER (ORDER BY sk_id_curr) - 1) // 500 AS batch_no FROM loan_applications
), batch_modes AS (
    SELECT DISTINCT ON (feature, batch_no) feature, batch_no, level AS batch_mode
    FROM cells JOIN batches USING (sk_id_curr)
    WHERE level IS NOT NULL
    GROUP BY feature, batch_no, level
    ORDER BY count(*) DESC, level
), results AS (
    SELECT sk_id_curr, batch_no, feature, coalesce(level, batch_mode, table_mode) AS filled
    FROM cells
    JOIN batches USING (sk_id_curr)
    LEFT JOIN batch_modes USING (feature, batch_no)
    LEFT JOIN table_modes USING (feature)
)
SELECT * FROM results PIVOT (first(filled) FOR feature IN (
    name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
    organization_type
))
