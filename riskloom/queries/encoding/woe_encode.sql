-- Each category's weight of evidence.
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
), encoded AS (
    SELECT *, if(n < 2, 0, ln(((s + 1) / (all_s + 2)) / ((n - s + 1) / (all_n - all_s + 2)))) AS woe
    FROM cells JOIN counts USING (column_name, category)
)
SELECT
    sk_id_curr,
    max(woe) FILTER (column_name = 'name_contract_type') AS name_contract_type_woe,
    max(woe) FILTER (column_name = 'code_gender') AS code_gender_woe,
    max(woe) FILTER (column_name = 'name_income_type') AS name_income_type_woe,
    max(woe) FILTER (column_name = 'name_education_type') AS name_education_type_woe,
    max(woe) FILTER (column_name = 'name_family_status') AS name_family_status_woe,
    max(woe) FILTER (column_name = 'organization_type') AS organization_type_woe
FROM encoded
GROUP BY sk_id_curr
