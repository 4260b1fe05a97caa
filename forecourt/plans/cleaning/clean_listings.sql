-- The most complete valid record of each title, price and mileage.
-- uses: ranked_duplicates
SELECT * EXCLUDE (preference) FROM ranked_duplicates WHERE preference = 1
