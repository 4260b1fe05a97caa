-- Median auction and retail prices per model and year.
-- uses: normalized_lots
SELECT maker, model_name, model_year, n_lots, n_cars, auction_median_yen, retail_median_yen,
       retail_median_yen / auction_median_yen AS retail_ratio
FROM (SELECT maker, title AS model_name, model_year, count(*) AS n_lots, median(midpoint) AS auction_median_yen
      FROM (SELECT *, price_low_yen / 2 + price_high_yen / 2 AS midpoint FROM normalized_lots)
      WHERE midpoint BETWEEN 1 AND 99999999 GROUP BY ALL)
JOIN (SELECT maker, model_name, model_year, count(*) AS n_cars, median(base_price_yen) AS retail_median_yen
      FROM cars WHERE base_price_yen BETWEEN 1 AND 99999999 GROUP BY ALL) USING (maker, model_name, model_year)
