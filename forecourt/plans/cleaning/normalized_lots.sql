-- The distinct auction lots, normalised.
-- uses: normalized_records, drop_refetched_lots
SELECT * FROM normalized_records WHERE site = 'auction' AND record_id IN (SELECT record_id FROM drop_refetched_lots)
