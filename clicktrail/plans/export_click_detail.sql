-- Every click-detail row of the button on the most links, formatted for export.
WITH target AS (
  SELECT campaign_button_name AS b FROM links WHERE campaign_button_name IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), k AS (SELECT * FROM links WHERE campaign_button_name = (SELECT b FROM target)),
c AS (SELECT DISTINCT id, link_id, clicked_at, ip, city, country, user_agent FROM link_clicks
      WHERE link_id IN (SELECT id FROM k)),
st AS (SELECT link_id, count(*) AS n, count(DISTINCT ip) AS u, max(clicked_at) AS m FROM c GROUP BY 1),
detail AS (
  SELECT (SELECT b FROM target) AS campaign_button, k.mobile_number AS mobile,
         'https://go.example.net/' || k.code AS short_link, k.long_url AS destination,
         coalesce(st.n, 0) AS total_clicks, coalesce(st.u, 0) AS unique_clicks,
         strftime(timezone('UTC', st.m), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_click, strftime(timezone('UTC', k.created_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS created,
         strftime(timezone('UTC', c.clicked_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS clicked_at, c.ip,
         concat_ws(', ', nullif(c.city, ''), nullif(c.country, '')) AS location, c.user_agent AS device,
         k.created_at AS o_created, c.clicked_at AS o_clicked, k.code AS o_code, c.id AS o_click
  FROM k LEFT JOIN st ON st.link_id = k.id LEFT JOIN c ON c.link_id = k.id
)
SELECT campaign_button, mobile, short_link, destination, total_clicks, unique_clicks, last_click, created, clicked_at, ip, location, device FROM detail
