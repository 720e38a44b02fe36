-- The unlabelled rows with the highest baseline risk, and the AUC of that risk on the labelled ones.
WITH linked AS (
    SELECT
        *,
        days_birth - days_registration AS gap_1,
        days_registration - days_id_publish AS gap_2,
        (days_id_publish - nullif(days_employed, 365243))::DOUBLE AS gap_3,
        CASE WHEN gap_1 + gap_2 + gap_3 IS NOT NULL AND code_gender || name_education_type IS NOT NULL
            THEN (gap_1, gap_2, gap_3, code_gender, name_education_type)
        END AS applicant
    FROM loan_applications
), rated AS (
    SELECT
        sk_id_curr,
        target,
        if(applicant IS NULL, NULL, count(*) OVER (PARTITION BY applicant)) AS n_applications,
        count(target) OVER organization AS n,
        1 / (1 + exp(-(n - 20) / 10)) AS weight,
        avg(target) OVER () AS prior,
        (1 - coalesce(list_avg([ext_source_1, ext_source_2, ext_source_3]), 0.5))
            * if(n = 0, prior, weight * avg(target) OVER organization + (1 - weight) * prior) AS risk
    FROM linked
    WINDOW organization AS (PARTITION BY coalesce(organization_type, 'Unknown'))
), ranked AS (
    SELECT target, rank() OVER (ORDER BY risk) + (count(*) OVER (PARTITION BY risk) - 1) / 2 AS mean_rank
    FROM rated
    WHERE target IS NOT NULL
)
SELECT
    sk_id_curr,
    row_number() OVER (ORDER BY risk DESC, sk_id_curr)::INTEGER AS place,
    risk,
    n_applications,
    (
        SELECT (sum(target * mean_rank) - sum(target) * (sum(target) + 1) / 2)
            / nullif(sum(target) * sum(1 - target), 0)
        FROM ranked
    ) AS baseline_auc
FROM rated
WHERE target IS NULL AND risk IS NOT NULL
QUALIFY place <= 100
