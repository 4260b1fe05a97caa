-- The predictions that have an actual.
-- uses: predictions_with_actuals
SELECT predictions.*, actual_yen, residual_yen
FROM predictions JOIN predictions_with_actuals USING (prediction_id)
WHERE actual_yen IS NOT NULL
