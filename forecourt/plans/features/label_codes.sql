-- Each value's number among the sorted distinct values of its column.
SELECT car_id,
       if(maker IS NULL, NULL, dense_rank() OVER (ORDER BY maker NULLS LAST) - 1)::INTEGER AS maker_code,
       if(color IS NULL, NULL, dense_rank() OVER (ORDER BY color NULLS LAST) - 1)::INTEGER AS color_code,
       if(prefecture IS NULL, NULL, dense_rank() OVER (ORDER BY prefecture NULLS LAST) - 1)::INTEGER
           AS prefecture_code
FROM cars
