-- Accident flag, transmission class and displacement. Of NFKC, only the usual full-width forms are spelled out.
SELECT record_id,
       CASE WHEN accident IN ('あり', '有', '有り') THEN true WHEN accident IN ('なし', '無', '無し') THEN false END
           AS accident_history,
       CASE WHEN gears LIKE '%CVT%' THEN 'CVT'
            WHEN gears LIKE '%AT%' OR gears LIKE '%オートマ%' THEN 'AT'
            WHEN gears LIKE '%MT%' OR gears LIKE '%マニュアル%' THEN 'MT'
            ELSE gears END AS transmission,
       try_cast(round(try_cast(regexp_extract(volume, '^(\d+(\.\d+)?)(cc|l)?$', 1) AS DECIMAL(30, 12))
                      * if(volume LIKE '%l', 1000, 1)) AS INTEGER) AS displacement_cc
FROM (SELECT DISTINCT record_id,
             regexp_replace(accident_history, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS accident,
             upper(regexp_replace(transmission, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS gears,
             translate(lower(regexp_replace(displacement, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$|[,，\p{Zs}]', '', 'g')),
                       '０１２３４５６７８９．ｃｌ', '0123456789.cl') AS volume
      FROM portal_records)
