-- Gaps filled with the mean of their batch of 500, or else of the table.
WITH doubles AS (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (
        sk_id_curr, target, is_instalment, is_credit_line, is_graduate, is_retired, is_apprentice, owns_home
    ))::DOUBLE
    FROM saved_features
), cells AS (
    SELECT sk_id_curr, feature, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM doubles UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
), batches AS (
    SELECT sk_id_curr, (row_number() OVER (ORDER BY sk_id_curr) - 1) // 500 AS batch_no FROM saved_features
), results AS (
    SELECT sk_id_curr, batch_no, feature, coalesce(
        x, avg(x) OVER (PARTITION BY feature, batch_no), avg(x) OVER (PARTITION BY feature)
    ) AS treated
    FROM cells JOIN batches USING (sk_id_curr)
)
SELECT * FROM results PIVOT (first(treated) FOR feature IN (
    child_count, region_grade, year_enquiries, has_email, retired_code, income, principal, goods_value,
    instalment, bureau_a, bureau_b, bureau_c, age_days, job_days, car_years, circle_size, burden,
    burden_again, markup_pace, visit_rate, past_arrears, ledger_day, fee_share, car_code, home_code
))
