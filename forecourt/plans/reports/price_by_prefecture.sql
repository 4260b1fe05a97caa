-- Supply and price level per listed prefecture.
-- uses: usable_cars
SELECT prefecture, area_name, count(car_id) AS n_cars, avg(total_price_yen) AS mean_price_yen,
       median(total_price_yen) AS median_price_yen,
       median(total_price_yen) / (SELECT median(total_price_yen) FROM usable_cars) AS price_index
FROM prefectures LEFT JOIN usable_cars USING (prefecture)
GROUP BY prefecture, area_name
