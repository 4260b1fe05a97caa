-- Each car's price history in one row.
-- uses: plausible_prices
SELECT car_id, count(*) AS n_observations,
       first(total_price_yen ORDER BY observed_at, price_id) AS first_price_yen,
       last(total_price_yen ORDER BY observed_at, price_id) AS last_price_yen,
       min(total_price_yen) AS min_price_yen, max(total_price_yen) AS max_price_yen,
       count(*) FILTER (total_price_yen <> price_before) AS n_changes,
       count(*) FILTER (total_price_yen < price_before) AS n_cuts,
       (max(observed_at)::DATE - min(observed_at)::DATE)::INTEGER AS days_listed
FROM plausible_prices
GROUP BY car_id
