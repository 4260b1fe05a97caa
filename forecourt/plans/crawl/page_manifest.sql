-- Every planned page of every run, with its address.
SELECT run_id, n::INTEGER AS page_no, site,
       CASE WHEN site = 'portal' AND n > 1 THEN replace(base_url, '.html', n || '.html')
            WHEN site = 'market' THEN base_url || '?page=' || n
            ELSE base_url END AS url
FROM (SELECT *, unnest(range(1, page_count::BIGINT + (site = 'auction')::INTEGER)) AS n
      FROM crawl_runs WHERE site IN ('portal', 'market', 'auction'))
