-- The 500 predictions per estimator whose id hashes lowest.
-- uses: scored_predictions
SELECT prediction_id, estimator, predicted_yen, actual_yen
FROM scored_predictions
QUALIFY row_number() OVER (PARTITION BY estimator ORDER BY md5(prediction_id::VARCHAR), prediction_id) <= 500
