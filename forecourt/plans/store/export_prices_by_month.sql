-- What the export holds per site and month.
SELECT site, date_trunc('month', observed_at)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT car_id) AS n_cars, count(total_price_yen) AS n_priced,
       coalesce(sum(total_price_yen), 0)::BIGINT AS sum_price_yen
FROM prices
GROUP BY site, month_start
