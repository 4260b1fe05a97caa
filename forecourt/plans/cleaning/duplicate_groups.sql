-- Groups of two or more duplicates, with the record that is kept.
-- uses: ranked_duplicates
SELECT title, price_yen, mileage_km, count(*) AS n_records, list(DISTINCT site ORDER BY site) AS sites,
       count(DISTINCT site) > 1 AS is_cross_site, arg_min(site, preference) AS kept_site,
       arg_min(record_id, preference) AS kept_record_id
FROM ranked_duplicates
GROUP BY title, price_yen, mileage_km
HAVING count(*) > 1
