-- Each numeric feature scaled to the unit interval, bent in five ways and scaled back.
WITH doubles AS (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (
        sk_id_curr, target, is_instalment, is_credit_line, is_graduate, is_retired, is_apprentice, owns_home
    ))::DOUBLE
    FROM saved_features
), cells AS (
    SELECT sk_id_curr, feature, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM doubles UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
), scaled AS (
    SELECT
        *,
        min(x) OVER (PARTITION BY feature) AS low,
        nullif(max(x) OVER (PARTITION BY feature) - low, 0) AS span,
        (x - low) / span AS share
    FROM cells
), results AS (
    SELECT
        sk_id_curr,
        feature,
        pow(share, 2) * span + low AS second_power,
        pow(share, 3) * span + low AS third_power,
        sqrt(share) * span + low AS root,
        ln(1 + share) * span + low AS logarithm,
        (exp(share) - 1) * span + low AS exponential
    FROM scaled
)
SELECT * FROM results PIVOT (
    first(second_power) AS squared, first(third_power) AS "cube", first(root) AS sqrt,
    first(logarithm) AS log, first(exponential) AS exp
FOR feature IN (
    child_count, region_grade, year_enquiries, has_email, retired_code, income, principal, goods_value,
    instalment, bureau_a, bureau_b, bureau_c, age_days, job_days, car_years, circle_size, burden,
    burden_again, markup_pace, visit_rate, past_arrears, ledger_day, fee_share, car_code, home_code
))
