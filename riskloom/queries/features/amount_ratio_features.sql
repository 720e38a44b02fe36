-- Ratios and differences of the four amounts.
SELECT
    sk_id_curr,
    annuity / nullif(credit, 0) AS credit_annuity,
    credit_annuity AS payment_rate,
    credit_annuity AS credit_term,
    credit / nullif(annuity, 0) AS credit_annuity_ratio,
    credit_annuity_ratio AS annuity_length_cr,
    credit_annuity_ratio AS credit_to_annuity_ratio,
    pow(credit_annuity_ratio, 2) AS annuity_length_cr_2,
    credit / nullif(goods, 0) AS credit_goods_price,
    credit_goods_price AS credit_goods_price_ratio,
    credit_goods_price AS credit_to_goods_ratio,
    annuity / nullif(income, 0) AS income_total_annuity,
    income_total_annuity AS annuity_income_perc,
    income_total_annuity AS annuity_income_percent,
    income_total_annuity AS annuity_to_income_ratio,
    income / nullif(credit, 0) AS income_total_credit,
    income_total_credit AS income_to_credit_ratio,
    income_total_credit AS income_credit_perc,
    credit / nullif(income, 0) AS credit_to_income_ratio,
    credit_to_income_ratio AS credit_income_percent,
    income / nullif(annuity, 0) AS income_annuity_ratio,
    goods / nullif(credit, 0) AS goods_perc,
    goods / nullif(income, 0) AS goods_price_to_income_ratio,
    goods - credit AS down_payment,
    (goods - credit) / nullif(goods, 0) AS down_payment_ratio,
    income - goods AS ratio_income_goods_hiku,
    credit - goods AS kinri,
    kinri AS credit_goods_price_diff
FROM (
    SELECT
        *, amt_income_total AS income, amt_credit AS credit, amt_annuity AS annuity,
        amt_goods_price AS goods
    FROM loan_applications
)
