-- Errors per maker, mileage band and estimator.
-- uses: scored_predictions, numeric_features
SELECT maker, mileage_band, estimator, count(*) AS n_predictions, avg(abs(residual_yen)) AS mae,
       avg(abs(residual_yen) / actual_yen) AS mape,
       row_number() OVER (PARTITION BY maker, mileage_band ORDER BY mae, estimator) = 1 AS is_best
FROM scored_predictions JOIN cars USING (car_id) JOIN numeric_features USING (car_id)
WHERE maker IS NOT NULL AND mileage_band IS NOT NULL
GROUP BY maker, mileage_band, estimator
