-- Planned pages that have not landed with status 200.
-- uses: page_manifest
SELECT run_id, page_no, site, url,
       CASE WHEN has_landed IS NULL THEN 'missing' WHEN http_status IS NULL THEN 'no_response'
            ELSE 'http_error' END AS reason,
       http_status,
       site <> 'auction' AND page_no = min(page_no) OVER (PARTITION BY run_id) AS stops_run
FROM page_manifest
LEFT JOIN (SELECT DISTINCT run_id, page_no, http_status, true AS has_landed FROM landed_pages)
    USING (run_id, page_no)
WHERE http_status IS DISTINCT FROM 200
