-- Each lot once per day.
SELECT DISTINCT scraped_at::DATE AS scrape_date, maker, title, grade, model_year, mileage_km, cartype, valuation,
       price_low, price_high, color
FROM auction_records
