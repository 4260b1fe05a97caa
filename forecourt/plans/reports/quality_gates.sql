-- How many cars fail each criterion.
WITH tidied AS (
    SELECT * REPLACE (nullif(trim(regexp_replace(title, '[\t-\r\x85\pZ]+', ' ', 'g')), '') AS title) FROM cars),
checks (check_name, n_failing) AS (
    SELECT 'enough_rows', greatest(500 - count(*), 0) FROM cars
    UNION ALL SELECT 'missing_title', count(*) FROM tidied WHERE title IS NULL
    UNION ALL SELECT 'missing_price', count(*) FROM cars WHERE total_price_yen IS NULL
    UNION ALL SELECT 'missing_year', count(*) FROM cars WHERE model_year IS NULL
    UNION ALL SELECT 'missing_mileage', count(*) FROM cars WHERE mileage_km IS NULL
    UNION ALL SELECT 'price_range', count(*) FROM cars WHERE total_price_yen NOT BETWEEN 1 AND 99999999
    UNION ALL SELECT 'year_range', count(*) FROM cars WHERE model_year NOT BETWEEN 1950 AND 2026
    UNION ALL SELECT 'mileage_range', count(*) FROM cars WHERE mileage_km < 0
    UNION ALL SELECT 'duplicates', count(*) - count(DISTINCT (title, total_price_yen, mileage_km)) FROM tidied
              WHERE title IS NOT NULL AND total_price_yen IS NOT NULL AND mileage_km IS NOT NULL)
SELECT check_name, (SELECT count(*) FROM cars) AS n_cars, n_failing,
       n_failing = 0 OR (check_name LIKE 'missing%' AND n_failing * 20 < (SELECT count(*) FROM cars)) AS passed
FROM checks
