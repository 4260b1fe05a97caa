-- One indicator per listed prefecture, and one per transmission class.
SELECT car_id,
       [(name IS NOT DISTINCT FROM prefecture)::INTEGER FOR name IN listed] AS prefecture_flags,
       (transmission IS NOT DISTINCT FROM 'AT')::INTEGER AS is_at,
       (transmission IS NOT DISTINCT FROM 'MT')::INTEGER AS is_mt,
       (transmission IS NOT DISTINCT FROM 'CVT')::INTEGER AS is_cvt
FROM (SELECT *, (SELECT coalesce(list(prefecture ORDER BY prefecture), []) FROM prefectures) AS listed FROM cars)
