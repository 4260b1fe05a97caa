-- Cars by mileage band and transmission, with all margins.
-- uses: numeric_features
SELECT coalesce(band, 'all') AS mileage_label, coalesce(gears, 'all') AS transmission_label, count(*) AS n_cars,
       count(*) / (SELECT count(*) FROM cars) AS car_share,
       avg(total_price_yen) FILTER (total_price_yen BETWEEN 1 AND 99999999) AS mean_price_yen
FROM (SELECT total_price_yen, coalesce(['0-30k', '30-60k', '60-100k', '100k+'][mileage_band + 1], 'unknown') AS band,
             CASE WHEN transmission IS NULL THEN 'unknown' WHEN transmission IN ('AT', 'MT', 'CVT') THEN transmission
                  ELSE 'other' END AS gears
      FROM cars JOIN numeric_features USING (car_id))
GROUP BY CUBE (band, gears)
HAVING count(*) > 0
