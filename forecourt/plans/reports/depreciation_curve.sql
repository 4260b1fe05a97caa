-- Median price per maker and age, against the age before and the youngest age.
-- uses: usable_cars
SELECT *, if(lag(car_age) OVER by_age = car_age - 1, median_price_yen / lag(median_price_yen) OVER by_age - 1, NULL)
              AS yearly_change,
       median_price_yen / first(median_price_yen) OVER by_age AS retained_share
FROM (SELECT maker, car_age, count(*) AS n_cars, median(total_price_yen) AS median_price_yen
      FROM usable_cars WHERE maker IS NOT NULL GROUP BY maker, car_age)
WINDOW by_age AS (PARTITION BY maker ORDER BY car_age)
