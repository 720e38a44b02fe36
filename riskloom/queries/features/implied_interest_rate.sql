-- The rate after exactly 501 updates of the annuity equation, starting from 0.9.
WITH loans AS (
    SELECT
        sk_id_curr,
        amt_credit / nullif(amt_annuity, 0) AS term,
        amt_annuity / nullif(amt_credit, 0) AS share,
        coalesce(cnt_payment, term) AS n
    FROM loan_applications
), solved AS (
    SELECT *, list_reduce(
        range(501)::DOUBLE[], lambda r, step: share * (pow(1 + r, n) - 1) / pow(1 + r, n), 0.9::DOUBLE
    ) AS rate
    FROM loans
)
SELECT
    sk_id_curr,
    CASE WHEN term > 0 THEN pow(term, 1 / term) - 1 END AS interest_rate,
    n AS cnt_payment,
    CASE WHEN abs(rate) < 1e-9 THEN 0 WHEN isfinite(rate) THEN rate END AS implied_rate
FROM solved
