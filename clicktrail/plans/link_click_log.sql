-- Raw click log of the most clicked link (ties: smallest code), one row per click id.
WITH target AS (
  SELECT l.code FROM links l
  JOIN (SELECT link_id, count(DISTINCT id) AS n FROM link_clicks GROUP BY 1) s ON s.link_id = l.id
  ORDER BY s.n DESC, l.code LIMIT 1
)
SELECT DISTINCT c.id, timezone('UTC', c.clicked_at) AS clicked_at, c.ip, c.city, c.country, c.referrer, c.user_agent
FROM link_clicks c
WHERE c.link_id IN (SELECT id FROM links WHERE code = (SELECT code FROM target))
