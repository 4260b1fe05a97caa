-- Pages per site and hour of their fetch.
SELECT site, date_trunc('hour', fetched_at) AS hour_start, count(*) FILTER (NOT is_late) AS n_pages,
       count(*) FILTER (NOT is_late AND http_status IS DISTINCT FROM 200) AS n_failed,
       coalesce(sum(octet_length(page_bytes)) FILTER (NOT is_late), 0)::BIGINT AS n_bytes,
       count(*) FILTER (is_late) AS n_late
FROM (SELECT DISTINCT *, landed_at > fetched_at + INTERVAL 2 HOUR AS is_late FROM landed_pages)
GROUP BY site, hour_start
