-- Pearson's correlation of each pair of features over the usable cars that have both.
-- uses: usable_cars, numeric_features, derived_features
WITH listed AS (
    SELECT unnest(range(1, 11)) AS place,
           unnest(['model_year', 'car_age', 'mileage_km', 'mileage_band', 'displacement_cc', 'displacement_band',
                   'km_per_year', 'has_inspection', 'inspection_months_left', 'accident_history']) AS feature),
vectors AS (
    SELECT [model_year, usable_cars.car_age, mileage_km, mileage_band, displacement_cc, displacement_band,
            km_per_year, has_inspection::INTEGER, inspection_months_left, accident_history::INTEGER] AS v
    FROM usable_cars JOIN numeric_features USING (car_id) JOIN derived_features USING (car_id))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(v) AS n_cars,
       if(count(DISTINCT v[a.place]) > 1 AND count(DISTINCT v[b.place]) > 1, corr(v[a.place], v[b.place]), NULL)
           AS correlation,
       coalesce(abs(correlation) > 0.95, false) AS is_redundant
FROM listed AS a JOIN listed AS b ON a.place < b.place
LEFT JOIN vectors ON v[a.place] + v[b.place] IS NOT NULL
GROUP BY a.feature, b.feature
