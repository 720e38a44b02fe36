-- Values scaled to mean 0 and population standard deviation 1.
WITH doubles AS (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (
        sk_id_curr, target, is_instalment, is_credit_line, is_graduate, is_retired, is_apprentice, owns_home
    ))::DOUBLE
    FROM saved_features
), cells AS (
    SELECT sk_id_curr, feature, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM doubles UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
), statistics AS (
    SELECT feature, favg(x) AS mean, stddev_pop(x) AS std, min(x) = max(x) AS is_constant
    FROM cells
    GROUP BY feature
), results AS (
    SELECT sk_id_curr, feature, CASE
        WHEN x IS NULL THEN NULL
        WHEN is_constant OR abs((x - mean) / std) < 1e-9 THEN 0
        ELSE (x - mean) / std
    END AS treated
    FROM cells JOIN statistics USING (feature)
)
SELECT * FROM results PIVOT (first(treated) FOR feature IN (
    child_count, region_grade, year_enquiries, has_email, retired_code, income, principal, goods_value,
    instalment, bureau_a, bureau_b, bureau_c, age_days, job_days, car_years, circle_size, burden,
    burden_again, markup_pace, visit_rate, past_arrears, ledger_day, fee_share, car_code, home_code
))
