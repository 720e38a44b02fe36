-- The AUC from the rank sum of the defaults, with tied scores sharing their mean rank.
WITH scored AS (
    SELECT DISTINCT run_name, sk_id_curr, fold, score, target
    FROM heldout_scores JOIN loan_applications USING (sk_id_curr)
    WHERE score IS NOT NULL AND target IS NOT NULL
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY run_name, auc_kind, fold ORDER BY score)
            + (count(*) OVER (PARTITION BY run_name, auc_kind, fold, score) - 1) / 2 AS mean_rank
    FROM (
        SELECT run_name, 'fold' AS auc_kind, fold, score, target FROM scored
        UNION ALL
        SELECT run_name, 'pooled', 0, score, target FROM scored
    )
), measured AS (
    SELECT
        run_name,
        auc_kind,
        fold,
        count(*) AS n_rows,
        sum(target)::BIGINT AS n_defaults,
        (sum(target * mean_rank) - n_defaults * (n_defaults + 1) / 2)
            / nullif(n_defaults * (n_rows - n_defaults), 0) AS auc
    FROM ranked
    GROUP BY run_name, auc_kind, fold
)
SELECT * FROM measured
UNION ALL
SELECT run_name, 'mean', 0, sum(n_rows)::BIGINT, sum(n_defaults)::BIGINT, avg(auc)
FROM measured
WHERE auc_kind = 'fold'
GROUP BY run_name
