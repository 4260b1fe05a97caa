-- One row per distinct auction lot.
SELECT min(record_id) AS record_id, maker, title, grade, model_year, mileage_km, cartype, valuation, price_low,
       price_high, color, count(DISTINCT record_id) AS n_copies, count(DISTINCT file_id) AS n_files,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM auction_records
GROUP BY ALL
