-- Every prediction with the last price observed up to its time.
-- uses: plausible_prices
SELECT prediction_id, p.car_id, estimator, predicted_yen, actual_yen, observed_at,
       actual_yen - predicted_yen AS residual_yen, maker, model_name
FROM predictions AS p
ASOF LEFT JOIN (SELECT car_id, observed_at, arg_max(total_price_yen, price_id) AS actual_yen
                FROM plausible_prices GROUP BY car_id, observed_at) AS o
    ON p.car_id = o.car_id AND predicted_at >= observed_at
LEFT JOIN cars ON cars.car_id = p.car_id
