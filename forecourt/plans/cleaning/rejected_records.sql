-- Records that break a rule, with all the rules they break.
-- uses: normalized_records
SELECT site, record_id, string_split(broken, ' ') AS reasons
FROM (SELECT site, record_id, concat_ws(' ',
             if(title IS NULL, 'no_title', NULL),
             if(price_yen IS NULL, 'no_price', NULL),
             if(price_yen NOT BETWEEN 1 AND 99999999, 'price_out_of_range', NULL),
             if(model_year IS NULL, 'no_year', NULL),
             if(model_year NOT BETWEEN 1950 AND 2026, 'year_out_of_range', NULL),
             if(mileage_km IS NULL, 'no_mileage', NULL),
             if(mileage_km < 0, 'negative_mileage', NULL)) AS broken
      FROM normalized_records)
WHERE broken <> ''
