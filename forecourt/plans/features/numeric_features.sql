-- Age, bands and log price, as of 2025.
SELECT car_id, 2025 - model_year AS car_age,
       CASE WHEN mileage_km < 0 THEN NULL WHEN mileage_km < 30000 THEN 0 WHEN mileage_km < 60000 THEN 1
            WHEN mileage_km < 100000 THEN 2 WHEN mileage_km >= 100000 THEN 3 END AS mileage_band,
       CASE WHEN displacement_cc < 1 THEN NULL WHEN displacement_cc <= 660 THEN 0 WHEN displacement_cc <= 1000 THEN 1
            WHEN displacement_cc <= 1500 THEN 2 WHEN displacement_cc <= 2000 THEN 3
            WHEN displacement_cc <= 3000 THEN 4 WHEN displacement_cc > 3000 THEN 5 END AS displacement_band,
       ln(if(total_price_yen > 0, total_price_yen, NULL)) AS log_price
FROM cars
