-- Counts for every vehicle column, and statistics for the numeric ones.
WITH cells AS (
    SELECT field_name, cell,
           if(field_name IN ('model_year', 'mileage_km', 'displacement_cc', 'total_price_yen', 'base_price_yen'),
              try_cast(cell AS DOUBLE), NULL) AS number
    FROM (SELECT COLUMNS(* EXCLUDE (car_id, updated_at))::VARCHAR FROM cars)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*))))
SELECT field_name, count(cell) AS n_values, count(*) - count(cell) AS n_nulls, count(DISTINCT cell) AS n_distinct,
       avg(number) AS mean_value, stddev_samp(number) AS std_value, min(number) AS min_value,
       quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75,
       max(number) AS max_value
FROM cells
GROUP BY field_name
