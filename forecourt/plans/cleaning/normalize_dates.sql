-- Western model years, and the last day of the inspection month.
-- uses: merge_raw_sources
SELECT site, record_id,
       CASE WHEN site = 'portal' THEN model_year::INTEGER
            WHEN regexp_full_match(left(written, 4), '\d+') THEN left(written, 4)::INTEGER
            ELSE try_cast(try_cast(replace(era.number, '元', '1') AS HUGEINT)
                          + CASE WHEN era.name IN ('令和', 'R', 'r') THEN 2018
                                 WHEN era.name IN ('平成', 'H', 'h') THEN 1988
                                 ELSE 1925 END AS INTEGER)
       END AS model_year,
       CASE WHEN regexp_full_match(inspection, '\d{6}') AND left(inspection, 4) BETWEEN '1950' AND '2099'
                 AND right(inspection, 2) BETWEEN '01' AND '12'
            THEN last_day(strptime(inspection, '%Y%m')) END AS inspection_date
FROM (SELECT site, record_id, model_year, inspection,
             translate(trim(regexp_replace(model_year, '[\t-\r\x85\pZ]+', ' ', 'g')),
                       '０１２３４５６７８９', '0123456789') AS written,
             regexp_extract(written, '^(令和|平成|昭和|[RHSrhs])(\d+|元)', ['name', 'number']) AS era
      FROM merge_raw_sources)
