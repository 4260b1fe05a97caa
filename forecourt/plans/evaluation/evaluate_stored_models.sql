-- Error measures per estimator and version.
-- uses: scored_predictions
SELECT *, coalesce(r2 >= 0.7, false) AS passes_gate, rank() OVER (ORDER BY rmse)::INTEGER AS rmse_rank
FROM (SELECT estimator, model_version, count(*) AS n_predictions, sqrt(avg(residual_yen ^ 2)) AS rmse,
             avg(abs(residual_yen)) AS mae, avg(abs(residual_yen) / actual_yen) AS mape,
             if(count(DISTINCT actual_yen) > 1, 1 - avg(residual_yen ^ 2) / var_pop(actual_yen), NULL) AS r2
      FROM scored_predictions GROUP BY estimator, model_version)
