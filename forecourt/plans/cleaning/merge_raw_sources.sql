-- The raw records of all sites, each once.
SELECT DISTINCT site, record_id, file_id, scraped_at, title, maker, grade, model_year, mileage_km, inspection,
       accident_history, bodywork_history, warranty, maintenance, displacement, transmission, total_price,
       base_price, other_fee, price_low, price_high, region_text, estimated_delivery, cartype, valuation, color
FROM (SELECT 'portal' AS site, * REPLACE (model_year::VARCHAR AS model_year) FROM portal_records
      UNION ALL BY NAME SELECT 'market' AS site, * FROM market_records
      UNION ALL BY NAME SELECT 'auction' AS site, * FROM auction_records)
