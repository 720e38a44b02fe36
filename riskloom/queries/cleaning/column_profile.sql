-- Counts, extremes, moments and exact quantiles of each numeric column.
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        sk_id_curr, target, flag_own_car, flag_own_home, name_contract_type, code_gender, name_income_type,
        name_education_type, name_family_status, organization_type
    ))::DOUBLE
    FROM loan_applications
), cells AS (
    SELECT * FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(x) AS n_values,
    count(cells.column_name) - count(x) AS n_nulls,
    min(x) AS min_value,
    max(x) AS max_value,
    max(abs(x)) AS max_abs,
    avg(x) AS mean_value,
    if(min(x) = max(x), 0, stddev_pop(x)) AS std_value,
    quantile_cont(x, 0.001::DOUBLE) AS q001,
    quantile_cont(x, 0.25::DOUBLE) AS q250,
    quantile_cont(x, 0.5::DOUBLE) AS q500,
    quantile_cont(x, 0.75::DOUBLE) AS q750,
    quantile_cont(x, 0.999::DOUBLE) AS q999
FROM (DESCRIBE SELECT * FROM numbers) LEFT JOIN cells USING (column_name)
GROUP BY column_name
