-- Each numeric column with its mean in the gaps.
WITH numbers AS (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (
        sk_id_curr, target, flag_own_car, flag_own_home, name_contract_type, code_gender, name_income_type,
        name_education_type, name_family_status, organization_type
    ))::DOUBLE
    FROM loan_applications
)
SELECT sk_id_curr, coalesce(COLUMNS(* EXCLUDE sk_id_curr), avg(COLUMNS(* EXCLUDE sk_id_curr)) OVER ())
FROM numbers
