-- Residuals in bins of 100,000 yen.
-- uses: scored_predictions
SELECT estimator, floor(residual_yen / 100000)::BIGINT * 100000 AS bin_start_yen, count(*) AS n_predictions,
       count(*) / sum(count(*)) OVER (PARTITION BY estimator) AS bin_share
FROM scored_predictions
GROUP BY estimator, bin_start_yen
