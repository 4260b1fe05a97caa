-- Gaps between cars and their history, and observations that contradict each other.
SELECT car_id, 'no_price' AS finding, 0::BIGINT AS n_rows FROM cars ANTI JOIN prices USING (car_id)
UNION ALL SELECT car_id, 'no_prediction', 0 FROM cars ANTI JOIN predictions USING (car_id)
UNION ALL SELECT car_id, 'orphan_prices', count(*) FROM prices ANTI JOIN cars USING (car_id) GROUP BY car_id
UNION ALL SELECT car_id, 'orphan_predictions', count(*) FROM predictions ANTI JOIN cars USING (car_id) GROUP BY car_id
UNION ALL SELECT car_id, 'conflicting_prices', count(*)
          FROM (SELECT car_id FROM prices GROUP BY car_id, site, observed_at HAVING count(DISTINCT total_price_yen) > 1)
          GROUP BY car_id
