-- The cars with a plausible price, year and mileage, with their split, age and log price.
-- uses: split_and_folds
SELECT *, 2025 - model_year AS car_age, ln(total_price_yen) AS log_price
FROM cars JOIN split_and_folds USING (car_id)
WHERE total_price_yen BETWEEN 1 AND 99999999 AND model_year BETWEEN 1950 AND 2026 AND mileage_km >= 0
