-- The five cars per model that are furthest below their latest valuation.
-- uses: usable_cars
SELECT car_id, maker, model_name,
       row_number() OVER (PARTITION BY maker, model_name ORDER BY total_price_yen - predicted_yen, car_id)::INTEGER
           AS value_rank,
       total_price_yen, predicted_yen, predicted_yen - total_price_yen AS saving_yen
FROM usable_cars
JOIN (SELECT car_id, last(predicted_yen ORDER BY predicted_at, prediction_id) AS predicted_yen
      FROM predictions GROUP BY car_id) USING (car_id)
WHERE maker IS NOT NULL AND model_name IS NOT NULL AND predicted_yen > total_price_yen
QUALIFY value_rank <= 5
