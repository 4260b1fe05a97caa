-- The yearly loss of value of each car's model, from its train cars.
-- uses: usable_cars
SELECT car_id, coalesce(n_cars, 0) AS n_basis, rate AS depreciation_rate
FROM cars
LEFT JOIN (SELECT maker, model_name, count(*) AS n_cars,
                  if(count(DISTINCT car_age) > 1, 1 - exp(regr_slope(log_price, car_age)), NULL) AS rate
           FROM usable_cars WHERE split_name = 'train' GROUP BY maker, model_name) USING (maker, model_name)
