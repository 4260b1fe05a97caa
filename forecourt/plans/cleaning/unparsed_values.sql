-- Raw texts that are not blank and yet give no normalised value.
-- uses: merge_raw_sources, normalized_records
SELECT site, field_name, raw_text, count(*) AS n_records, min(record_id) AS example_record_id
FROM (SELECT site, record_id,
             unnest(['model_year', 'inspection', 'accident_history', 'displacement', 'region_text',
                     'transmission']) AS field_name,
             unnest([r.model_year, inspection, r.accident_history, displacement, region_text,
                     r.transmission]) AS raw_text,
             unnest([n.model_year IS NULL, inspection_date IS NULL, n.accident_history IS NULL,
                     displacement_cc IS NULL, prefecture IS NULL,
                     n.transmission NOT IN ('AT', 'MT', 'CVT')]) AS has_failed
      FROM merge_raw_sources AS r JOIN normalized_records AS n USING (site, record_id))
WHERE has_failed AND regexp_matches(raw_text, '[^\t-\r\x85\pZ]')
GROUP BY site, field_name, raw_text
