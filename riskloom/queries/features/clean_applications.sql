-- The applications without the useless flag, sentinels, text flags or missing categories.
SELECT
    * EXCLUDE (flag_mobil, number) REPLACE (
        coalesce(name_contract_type, 'Unknown') AS name_contract_type,
        coalesce(code_gender, 'Unknown') AS code_gender,
        coalesce(name_income_type, 'Unknown') AS name_income_type,
        coalesce(name_education_type, 'Unknown') AS name_education_type,
        coalesce(name_family_status, 'Unknown') AS name_family_status,
        coalesce(organization_type, 'Unknown') AS organization_type,
        nullif(days_employed, 365243) AS days_employed,
        nullif(days_last_phone_change, 0) AS days_last_phone_change,
        try_cast(regexp_extract(flag_own_car, number) AS DOUBLE) AS flag_own_car,
        try_cast(regexp_extract(flag_own_home, number) AS DOUBLE) AS flag_own_home
    ),
    days_employed IS NOT DISTINCT FROM 365243 AS days_employed_anomaly
FROM (SELECT *, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$' AS number FROM loan_applications)
