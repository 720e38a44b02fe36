-- The outermost thousandth at both ends, clipped in the columns that reach beyond a million.
WITH doubles AS (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (
        sk_id_curr, target, is_instalment, is_credit_line, is_graduate, is_retired, is_apprentice, owns_home
    ))::DOUBLE
    FROM saved_features
), cells AS (
    SELECT sk_id_curr, feature, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM doubles UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
), statistics AS (
    SELECT feature, quantile_cont(x, 0.001) AS low, quantile_cont(x, 0.999) AS high
    FROM cells
    GROUP BY feature
    HAVING max(abs(x)) > 1e6
), results AS (
    SELECT sk_id_curr, feature, CASE WHEN x < low THEN low WHEN x > high THEN high ELSE x END AS treated
    FROM cells LEFT JOIN statistics USING (feature)
)
SELECT * FROM results PIVOT (first(treated) FOR feature IN (
    child_count, region_grade, year_enquiries, has_email, retired_code, income, principal, goods_value,
    instalment, bureau_a, bureau_b, bureau_c, age_days, job_days, car_years, circle_size, burden,
    burden_again, markup_pace, visit_rate, past_arrears, ledger_day, fee_share, car_code, home_code
))
