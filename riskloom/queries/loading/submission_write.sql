-- The mean fold prediction of every wanted application.
SELECT sk_id_curr, avg(score) AS target, count(score)::INTEGER AS n_models
FROM score_template LEFT JOIN (SELECT DISTINCT * FROM fold_predictions) USING (sk_id_curr)
GROUP BY sk_id_curr
