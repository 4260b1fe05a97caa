-- Errors per tenth of each estimator's actuals.
-- uses: scored_predictions
SELECT estimator, decile::INTEGER AS decile, count(*) AS n_predictions, min(actual_yen) AS min_actual_yen,
       max(actual_yen) AS max_actual_yen, avg(residual_yen) AS mean_residual_yen, avg(abs(residual_yen)) AS mae
FROM (SELECT *, ntile(10) OVER (PARTITION BY estimator ORDER BY actual_yen, prediction_id) AS decile
      FROM scored_predictions)
GROUP BY ALL
