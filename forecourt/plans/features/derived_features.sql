-- Ratios and remaining inspection time, as of 2025-12-31.
SELECT car_id, if(total_price_yen > 0 AND mileage_km > 0, total_price_yen / mileage_km, NULL) AS price_per_km,
       if(mileage_km >= 0, mileage_km / if(model_year > 2024, 1, 2025 - model_year), NULL) AS km_per_year,
       coalesce(inspection_date >= DATE '2025-12-31', false) AS has_inspection,
       greatest(date_diff('month', DATE '2025-12-31', inspection_date), 0)::INTEGER AS inspection_months_left
FROM cars
