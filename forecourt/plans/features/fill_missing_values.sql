-- Gaps filled with the median or the most frequent value of the priced train cars.
-- uses: split_and_folds
WITH priced AS (SELECT * FROM cars JOIN split_and_folds USING (car_id) WHERE total_price_yen IS NOT NULL),
train AS (SELECT * FROM priced WHERE split_name = 'train'),
filled AS (
    SELECT car_id,
           coalesce(model_year, (SELECT median(model_year::DOUBLE) FROM train)) AS model_year,
           coalesce(mileage_km, (SELECT median(mileage_km::DOUBLE) FROM train)) AS mileage_km,
           coalesce(displacement_cc, (SELECT median(displacement_cc::DOUBLE) FROM train)) AS displacement_cc,
           coalesce(maker, (SELECT maker FROM train GROUP BY 1 ORDER BY count(maker) DESC, 1 LIMIT 1)) AS maker,
           coalesce(transmission, (SELECT transmission FROM train GROUP BY 1
                                   ORDER BY count(transmission) DESC, 1 LIMIT 1)) AS transmission,
           coalesce(color, (SELECT color FROM train GROUP BY 1 ORDER BY count(color) DESC, 1 LIMIT 1)) AS color
    FROM priced)
SELECT f.*, list_sum([f.model_year IS DISTINCT FROM p.model_year, f.mileage_km IS DISTINCT FROM p.mileage_km,
                      f.displacement_cc IS DISTINCT FROM p.displacement_cc, f.maker IS DISTINCT FROM p.maker,
                      f.transmission IS DISTINCT FROM p.transmission, f.color IS DISTINCT FROM p.color
                     ]::INTEGER[])::INTEGER AS n_filled
FROM filled AS f JOIN priced AS p USING (car_id)
