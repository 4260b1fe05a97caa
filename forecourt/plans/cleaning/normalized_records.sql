-- Every raw record with all fields of a listing.
-- uses: merge_raw_sources, normalize_names, normalize_amounts, normalize_dates, normalize_specs, standardize_regions
SELECT site, record_id, scraped_at, named.title, named.maker, dates.model_year, amounts.mileage_km, inspection_date,
       specs.accident_history,
       nullif(regexp_replace(warranty, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS warranty,
       displacement_cc, specs.transmission, price_yen, total_price_yen, base_price_yen, price_low_yen,
       price_high_yen, prefecture,
       nullif(regexp_replace(color, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS color,
       nullif(regexp_replace(grade, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS grade
FROM merge_raw_sources
JOIN normalize_names AS named USING (site, record_id)
JOIN normalize_amounts AS amounts USING (site, record_id)
JOIN normalize_dates AS dates USING (site, record_id)
LEFT JOIN (SELECT 'portal' AS site, * FROM normalize_specs) AS specs USING (site, record_id)
LEFT JOIN standardize_regions USING (site, record_id)
