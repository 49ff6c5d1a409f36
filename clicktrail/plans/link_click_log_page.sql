-- First page (50 rows) of the most clicked link's click log, newest first.
WITH target AS (
  SELECT l.code FROM links l
  JOIN (SELECT link_id, count(DISTINCT id) AS n FROM link_clicks GROUP BY 1) s ON s.link_id = l.id
  ORDER BY s.n DESC, l.code LIMIT 1
), log AS (
  SELECT DISTINCT c.id, c.clicked_at, c.ip, c.city, c.country, c.referrer, c.user_agent
  FROM link_clicks c WHERE c.link_id IN (SELECT id FROM links WHERE code = (SELECT code FROM target))
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY clicked_at DESC, id) AS pos, count(*) OVER () AS total FROM log
)
SELECT CAST(pos AS INTEGER) AS row_number, id, timezone('UTC', clicked_at) AS clicked_at, ip, city, country, referrer,
       user_agent, total AS total_count, 1 AS page, 50 AS page_size,
       CAST(greatest(1, ceil(total / 50)) AS INTEGER) AS total_pages
FROM ordered WHERE pos <= 50
