-- How often the stored intervals hold the actual, per estimator and month.
-- uses: scored_predictions
SELECT estimator, date_trunc('month', predicted_at)::DATE AS month_start, count(*) AS n_predictions,
       count(*) FILTER (actual_yen < lower_yen) AS n_below,
       count(*) FILTER (NOT actual_yen < lower_yen AND actual_yen > upper_yen) AS n_above,
       (n_predictions - n_below - n_above) / n_predictions AS coverage,
       avg(upper_yen - lower_yen) AS mean_width_yen
FROM scored_predictions WHERE lower_yen IS NOT NULL AND upper_yen IS NOT NULL
GROUP BY estimator, month_start
