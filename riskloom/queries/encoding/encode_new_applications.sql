-- The deliveries, encoded with the counts of the stored applications.
WITH cells AS (
    SELECT sk_id_curr, target, column_name, coalesce(level, 'Unknown') AS category
    FROM loan_applications UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
        organization_type
    ))
), delivered AS (
    SELECT feed_id, sk_id_curr, column_name, coalesce(level, 'Unknown') AS category
    FROM application_feed UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
        organization_type
    ))
), counts AS (
    SELECT column_name, category, count(target) AS labelled, sum(target) AS defaults FROM cells GROUP BY ALL
), encoded AS (
    SELECT
        *,
        if(n = 0, prior, prior + (s / n - prior) / (1 + exp(-(n - 20) / 10))) AS target_encoded,
        if(n < 2, prior, (s + prior) / (n + 1)) AS smoothed_mean,
        if(n < 2, 0, ln(((s + 1) / (all_s + 2)) / ((n - s + 1) / (all_n - all_s + 2)))) AS woe
    FROM (
        SELECT
            *,
            coalesce(labelled, 0) AS n,
            coalesce(defaults, 0) AS s,
            (SELECT count(target) FROM loan_applications) AS all_n,
            (SELECT sum(target) FROM loan_applications) AS all_s,
            (SELECT avg(target) FROM loan_applications) AS prior
        FROM delivered LEFT JOIN counts USING (column_name, category)
    )
)
SELECT
    feed_id,
    sk_id_curr,
    max(target_encoded) FILTER (column_name = 'name_contract_type') AS name_contract_type_target_encoded,
    max(target_encoded) FILTER (column_name = 'code_gender') AS code_gender_target_encoded,
    max(target_encoded) FILTER (column_name = 'name_income_type') AS name_income_type_target_encoded,
    max(target_encoded) FILTER (column_name = 'name_education_type') AS name_education_type_target_encoded,
    max(target_encoded) FILTER (column_name = 'name_family_status') AS name_family_status_target_encoded,
    max(target_encoded) FILTER (column_name = 'organization_type') AS organization_type_target_encoded,
    max(smoothed_mean) FILTER (column_name = 'name_contract_type') AS name_contract_type_smoothed_mean,
    max(smoothed_mean) FILTER (column_name = 'code_gender') AS code_gender_smoothed_mean,
    max(smoothed_mean) FILTER (column_name = 'name_income_type') AS name_income_type_smoothed_mean,
    max(smoothed_mean) FILTER (column_name = 'name_education_type') AS name_education_type_smoothed_mean,
    max(smoothed_mean) FILTER (column_name = 'name_family_status') AS name_family_status_smoothed_mean,
    max(smoothed_mean) FILTER (column_name = 'organization_type') AS organization_type_smoothed_mean,
    max(woe) FILTER (column_name = 'name_contract_type') AS name_contract_type_woe,
    max(woe) FILTER (column_name = 'code_gender') AS code_gender_woe,
    max(woe) FILTER (column_name = 'name_income_type') AS name_income_type_woe,
    max(woe) FILTER (column_name = 'name_education_type') AS name_education_type_woe,
    max(woe) FILTER (column_name = 'name_family_status') AS name_family_status_woe,
    max(woe) FILTER (column_name = 'organization_type') AS organization_type_woe
FROM encoded
GROUP BY feed_id, sk_id_curr
