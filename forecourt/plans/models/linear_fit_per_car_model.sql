-- Least squares on two inputs per car model, from the simple regressions between the three columns.
-- uses: usable_cars
WITH simple AS (
    SELECT maker, model_name, count(*) AS n_cars, avg(log_price) AS y, avg(car_age) AS a, avg(km) AS k,
           regr_slope(log_price, car_age) AS y_on_a, regr_slope(log_price, km) AS y_on_k,
           regr_slope(km, car_age) AS k_on_a, regr_slope(car_age, km) AS a_on_k,
           regr_slope(car_age, log_price) AS a_on_y, regr_slope(km, log_price) AS k_on_y,
           count(DISTINCT car_age) > 1 AND count(DISTINCT km) > 1 AND 1 - k_on_a * a_on_k > 1e-11 AS is_unique,
           count(DISTINCT log_price) > 1 AS prices_vary
    FROM (SELECT *, mileage_km / 10000 AS km FROM usable_cars WHERE maker IS NOT NULL AND model_name IS NOT NULL)
    GROUP BY maker, model_name HAVING count(*) >= 10),
solved AS (
    SELECT *, if(is_unique, (y_on_a - y_on_k * k_on_a) / (1 - k_on_a * a_on_k), NULL) AS age_coefficient,
              if(is_unique, (y_on_k - y_on_a * a_on_k) / (1 - k_on_a * a_on_k), NULL) AS mileage_coefficient
    FROM simple)
SELECT maker, model_name, n_cars, y - age_coefficient * a - mileage_coefficient * k AS intercept, age_coefficient,
       mileage_coefficient, if(prices_vary, age_coefficient * a_on_y + mileage_coefficient * k_on_y, NULL) AS r2
FROM solved
