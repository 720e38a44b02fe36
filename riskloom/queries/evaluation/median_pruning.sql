-- Each report against the median of the study's earlier finished trials at the same fold.
WITH reports AS (
    SELECT *, count(*) OVER (PARTITION BY trial_id) = n_folds AS finished
    FROM (SELECT DISTINCT * FROM trial_reports) JOIN search_trials USING (trial_id)
    WHERE auc IS NOT NULL AND fold BETWEEN 1 AND n_folds
), predecessors AS (
    SELECT trial_id, count(*) FILTER (finished) OVER (
        PARTITION BY study_id ORDER BY trial_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS n_earlier
    FROM (SELECT DISTINCT trial_id, study_id, trial_no, finished FROM reports)
)
SELECT
    trial_id,
    fold,
    max(auc) OVER (PARTITION BY trial_id ORDER BY fold) AS best_auc,
    n_earlier,
    median(auc) FILTER (finished) OVER (
        PARTITION BY study_id, fold ORDER BY trial_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS median_auc,
    coalesce(n_earlier >= 5 AND best_auc < median_auc, false) AS should_prune
FROM reports JOIN predecessors USING (trial_id)
