-- Runs of equal consecutive prices per car.
-- uses: plausible_prices
WITH numbered AS (
    SELECT *, sum((total_price_yen IS DISTINCT FROM price_before)::INTEGER)
                  OVER (PARTITION BY car_id ORDER BY observed_at, price_id) AS period_no
    FROM plausible_prices)
SELECT first(price_id ORDER BY observed_at, price_id) AS price_id, car_id, total_price_yen,
       lag(total_price_yen) OVER in_order AS previous_price_yen, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER in_order AS valid_to, count(*) AS n_observations
FROM numbered
GROUP BY car_id, period_no, total_price_yen
WINDOW in_order AS (PARTITION BY car_id ORDER BY period_no)
