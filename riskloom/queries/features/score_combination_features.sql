-- Combinations of the external scores; a missing score makes them null.
SELECT
    sk_id_curr,
    (x1 + x2 + x3) / 3 AS ext_123_mean,
    (2 * x1 + 3 * x2 + 4 * x3) / 9 AS ext_sources_weighted,
    ext_sources_weighted AS ext_source_1_2_3_weighted,
    x1 * x2 * x3 AS ext_source_prod,
    (x1 + x2) / 2 AS ext_12_mean,
    ext_12_mean AS ext_source_1_2_mean,
    abs(x1 - x2) AS ext_12_sabun,
    ext_12_sabun AS ext_source_1_2_diff,
    x1 * x2 AS app_ext_source_1_ext_source_2_kake,
    (x1 + x3) / 2 AS ext_13_mean,
    ext_13_mean AS ext_source_1_3_mean,
    abs(x1 - x3) AS ext_13_sabun,
    ext_13_sabun AS ext_source_1_3_diff,
    x1 * x3 AS app_ext_source_1_ext_source_3_kake,
    (x2 + x3) / 2 AS ext_23_mean,
    ext_23_mean AS ext_source_2_3_mean,
    abs(x2 - x3) AS ext_23_sabun,
    ext_23_sabun AS ext_source_2_3_diff,
    x2 * x3 AS app_ext_source_2_ext_source_3_kake,
    x1 / nullif(days_birth / 365, 0) AS app_ext_source_1_days_birth_waru,
    x2 / nullif(days_birth / 365, 0) AS app_ext_source_2_days_birth_waru,
    x3 / nullif(days_birth / 365, 0) AS app_ext_source_3_days_birth_waru,
    x1 / nullif(days_employed / 365, 0) AS app_ext_source_1_days_employed_waru,
    x2 / nullif(days_employed / 365, 0) AS app_ext_source_2_days_employed_waru,
    x3 / nullif(days_employed / 365, 0) AS app_ext_source_3_days_employed_waru,
    amt_income_total / nullif(x3, 0) AS amt_income_total_div_ext_source_3,
    amt_credit / nullif(x3, 0) AS amt_credit_div_ext_source_3,
    amt_annuity / nullif(x3, 0) AS amt_annuity_div_ext_source_3,
    amt_goods_price / nullif(x3, 0) AS amt_goods_price_div_ext_source_3
FROM (
    SELECT
        *, ext_source_1 AS x1, ext_source_2 AS x2, ext_source_3 AS x3
    FROM loan_applications
)
