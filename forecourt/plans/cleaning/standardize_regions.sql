-- The prefecture whose name is the longest start of the seller's place.
-- uses: merge_raw_sources
SELECT site, record_id, prefecture, area_name, nullif(trim(substr(place, length(written) + 1)), '') AS city
FROM (SELECT site, record_id, trim(regexp_replace(region_text, '[\t-\r\x85\pZ]+', ' ', 'g')) AS place
      FROM merge_raw_sources WHERE site <> 'auction')
LEFT JOIN (SELECT *, unnest([prefecture, short_name]) AS written FROM prefectures) ON starts_with(place, written)
QUALIFY row_number() OVER (PARTITION BY site, record_id ORDER BY length(written) DESC, prefecture) = 1
