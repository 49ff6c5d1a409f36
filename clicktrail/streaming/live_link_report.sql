-- Figures of every link over stored clicks and the hits that name its code.
WITH headers AS (
  SELECT request_id, code, received_at,
         nullif(trim(string_split(list_filter(headers, lambda h: lower(h.name) = 'x-forwarded-for')[1].value, ',')[1]), '') AS forwarded,
         nullif(list_filter(headers, lambda h: lower(h.name) = 'x-real-ip')[1].value, '') AS real
  FROM (SELECT DISTINCT request_id, code, received_at, headers FROM redirect_hits)
),
opens AS (
  SELECT link_id, ip, clicked_at FROM (SELECT DISTINCT id, link_id, ip, clicked_at FROM link_clicks)
  UNION ALL SELECT l.id, coalesce(h.forwarded, h.real), h.received_at FROM headers h JOIN links l ON l.code = h.code
)
SELECT l.id, l.code, count(o.link_id) AS total_clicks, count(DISTINCT o.ip) AS unique_clicks,
       timezone('UTC', max(o.clicked_at)) AS last_clicked_at
FROM links l LEFT JOIN opens o ON o.link_id = l.id GROUP BY l.id, l.code
