-- Every lot paired with every retail record that fits it, then counted.
-- uses: normalized_records, normalized_lots
SELECT lot.record_id AS lot_record_id, count(offer.record_id) OVER (PARTITION BY lot.record_id) AS n_matches,
       offer.site AS match_site, offer.record_id AS match_record_id, offer.base_price_yen AS match_price_yen
FROM normalized_lots AS lot
LEFT JOIN (SELECT *, unnest(list_distinct(string_split(title, ' '))) AS word
           FROM normalized_records WHERE site <> 'auction') AS offer
    ON lot.maker = offer.maker AND lot.model_year = offer.model_year AND lot.title = offer.word
   AND floor(lot.mileage_km / 10000) = floor(offer.mileage_km / 10000)
   AND offer.base_price_yen BETWEEN lot.price_low_yen AND lot.price_high_yen
QUALIFY row_number() OVER (
    PARTITION BY lot.record_id ORDER BY offer.base_price_yen, offer.site DESC, offer.record_id) = 1
