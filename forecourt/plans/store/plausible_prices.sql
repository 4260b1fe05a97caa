-- The observations with a real price, each with the price observed before it.
SELECT *, lag(total_price_yen) OVER (PARTITION BY car_id ORDER BY observed_at, price_id) AS price_before
FROM prices WHERE total_price_yen BETWEEN 1 AND 99999999
