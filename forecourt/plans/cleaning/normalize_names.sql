-- Tidy titles, and the maker whose spelling is the longest start of the title or of the stated maker.
-- uses: merge_raw_sources
SELECT site, record_id, tidy_title AS title, coalesce(makers.maker, stated) AS maker
FROM (SELECT site, record_id,
             nullif(trim(regexp_replace(title, '[\t-\r\x85\pZ]+', ' ', 'g')), '') AS tidy_title,
             nullif(trim(regexp_replace(maker, '[\t-\r\x85\pZ]+', ' ', 'g')), '') AS stated,
             translate(if(site = 'auction', stated, tidy_title),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS searched
      FROM merge_raw_sources)
LEFT JOIN (SELECT *, translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
           FROM makers) AS makers ON starts_with(searched, folded)
QUALIFY row_number() OVER (PARTITION BY site, record_id ORDER BY length(spelling) DESC, spelling) = 1
