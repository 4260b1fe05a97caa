-- The valid records, numbered among their duplicates from the most complete one.
-- uses: normalized_records
SELECT *, row_number() OVER (
           PARTITION BY title, price_yen, mileage_km
           ORDER BY list_count([maker, inspection_date::VARCHAR, accident_history::VARCHAR, warranty,
                                displacement_cc::VARCHAR, transmission, total_price_yen::VARCHAR,
                                base_price_yen::VARCHAR, price_low_yen::VARCHAR, price_high_yen::VARCHAR,
                                prefecture, color, grade]) DESC,
                    list_position(['portal', 'market', 'auction'], site), record_id) AS preference
FROM normalized_records
WHERE title IS NOT NULL AND price_yen BETWEEN 1 AND 99999999 AND model_year BETWEEN 1950 AND 2026
  AND mileage_km >= 0
