-- Observations whose price differs from the one before.
-- uses: plausible_prices
SELECT price_id, car_id, observed_at, price_before AS old_price_yen, total_price_yen AS new_price_yen,
       total_price_yen < price_before AS is_cut
FROM plausible_prices WHERE total_price_yen <> price_before
