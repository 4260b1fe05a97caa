-- Each car that has a more complete duplicate, with the size of its history.
WITH paired AS (
    SELECT car_id, first(car_id) OVER (
               PARTITION BY tidy_title, total_price_yen, mileage_km
               ORDER BY list_count([site, maker, model_name, grade, model_year::VARCHAR, inspection_date::VARCHAR,
                                    accident_history::VARCHAR, warranty, displacement_cc::VARCHAR, transmission,
                                    base_price_yen::VARCHAR, prefecture, color]) DESC, car_id) AS kept_car_id
    FROM (SELECT *, trim(regexp_replace(title, '[\t-\r\x85\pZ]+', ' ', 'g')) AS tidy_title FROM cars)
    WHERE tidy_title <> '' AND total_price_yen IS NOT NULL AND mileage_km IS NOT NULL)
SELECT car_id, kept_car_id,
       (SELECT count(*) FROM prices WHERE prices.car_id = paired.car_id) AS n_prices,
       (SELECT count(*) FROM predictions WHERE predictions.car_id = paired.car_id) AS n_predictions
FROM paired WHERE car_id <> kept_car_id
