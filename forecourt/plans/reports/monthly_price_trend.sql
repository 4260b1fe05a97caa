-- Each car's last price per month, summarised per maker.
-- uses: plausible_prices
WITH monthly AS (
    SELECT car_id, date_trunc('month', observed_at)::DATE AS month_start,
           last(total_price_yen ORDER BY observed_at, price_id) AS price
    FROM plausible_prices GROUP BY car_id, month_start)
SELECT maker, this.month_start, count(*) AS n_cars, median(this.price) AS median_price_yen,
       count(earlier.price) AS n_continuing, avg(this.price / earlier.price) AS same_car_ratio
FROM monthly AS this
JOIN cars ON cars.car_id = this.car_id AND maker IS NOT NULL
LEFT JOIN monthly AS earlier
    ON earlier.car_id = this.car_id AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
GROUP BY maker, this.month_start
