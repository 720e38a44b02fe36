-- The ten best finished trials of each study.
WITH reports AS (
    SELECT *, count(*) OVER (PARTITION BY trial_id) = n_folds AS finished
    FROM (SELECT DISTINCT * FROM trial_reports) JOIN search_trials USING (trial_id)
    WHERE auc IS NOT NULL AND fold BETWEEN 1 AND n_folds
), averaged AS (
    SELECT *, count(*) OVER study AS n_trials, count(mean_auc) OVER study AS n_finished
    FROM search_trials
    LEFT JOIN (SELECT trial_id, avg(auc) AS mean_auc FROM reports WHERE finished GROUP BY trial_id) USING (trial_id)
    WINDOW study AS (PARTITION BY study_id)
)
SELECT
    study_id,
    row_number() OVER (PARTITION BY study_id ORDER BY round(mean_auc, 9) DESC, trial_no)::INTEGER AS place,
    trial_id, trial_no, width_1, width_2, learning_rate, batch_size, mean_auc, n_trials, n_finished
FROM averaged
WHERE mean_auc IS NOT NULL
QUALIFY place <= 10
