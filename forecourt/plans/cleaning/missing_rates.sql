-- The share of records that lack each key field, per site and day.
-- uses: normalized_records
SELECT site, scrape_date, field_name, count(*) AS n_records, count(*) FILTER (is_missing) AS n_missing,
       n_missing / n_records AS missing_rate, missing_rate < 0.05 AS passed
FROM (SELECT site, scraped_at::DATE AS scrape_date,
             unnest(['title', 'price_yen', 'model_year', 'mileage_km']) AS field_name,
             unnest([title IS NULL, price_yen IS NULL, model_year IS NULL, mileage_km IS NULL]) AS is_missing
      FROM normalized_records)
GROUP BY site, scrape_date, field_name
