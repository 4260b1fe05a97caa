-- The known model name that a title mentions first, or else the word after its maker.
-- uses: normalize_names
WITH known AS (
    SELECT name, first(maker ORDER BY maker IS NULL, n DESC, maker) AS usual_maker
    FROM (SELECT nullif(trim(regexp_replace(model_name, '[\t-\r\x85\pZ]+', ' ', 'g')), '') AS name, maker, count(*) AS n
          FROM cars GROUP BY ALL)
    WHERE name IS NOT NULL GROUP BY name),
named AS (
    SELECT site, record_id, maker, if(site = 'auction', title, coalesce(
        (SELECT first(name ORDER BY instr(' ' || title || ' ', ' ' || name || ' '), length(name) DESC)
         FROM known WHERE contains(' ' || title || ' ', ' ' || name || ' ')),
        nullif(split_part(ltrim(substr(title, 1 + (
            SELECT max(length(spelling)) FROM makers
            WHERE starts_with(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        ))), ' ', 1), ''))) AS model_name
    FROM normalize_names)
SELECT site, record_id, coalesce(maker, usual_maker) AS maker, model_name, name IS NOT NULL AS is_known
FROM named LEFT JOIN known ON name = model_name
