-- Prices in whole yen and mileage in whole kilometres, cut toward zero.
-- uses: merge_raw_sources
SELECT site, record_id, if(site = 'auction', least(low, high), total) AS price_yen, total AS total_price_yen,
       base AS base_price_yen, least(low, high) AS price_low_yen, greatest(low, high) AS price_high_yen,
       km AS mileage_km
FROM (SELECT site, record_id,
             try_cast(trunc(total_price * 10000) AS BIGINT) AS total,
             try_cast(trunc(base_price * 10000) AS BIGINT) AS base,
             try_cast(trunc(price_low * 10000) AS BIGINT) AS low,
             try_cast(trunc(price_high * 10000) AS BIGINT) AS high,
             try_cast(trunc(mileage_km) AS BIGINT) AS km
      FROM merge_raw_sources)
