-- Prices per maker and year, per maker, and in total.
-- uses: usable_cars
SELECT (grouping(maker) + grouping(model_year))::INTEGER AS rollup_level, maker, model_year, count(*) AS n_cars,
       avg(total_price_yen) AS mean_price_yen, min(total_price_yen) AS min_price_yen,
       max(total_price_yen) AS max_price_yen, avg(mileage_km) AS mean_mileage_km
FROM usable_cars
GROUP BY ROLLUP (maker, model_year)
HAVING count(*) > 0
