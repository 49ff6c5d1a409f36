-- Links report of the tenant owning the most links: that tenant's links and clicks only.
WITH tenant AS (
  SELECT account_id FROM links WHERE account_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), l AS (SELECT * FROM links WHERE account_id = (SELECT account_id FROM tenant)),
c AS (SELECT * FROM link_clicks WHERE account_id = (SELECT account_id FROM tenant))
SELECT l.id, l.code, l.long_url, l.mobile_number, l.campaign_button_name, l.label,
       timezone('UTC', l.created_at) AS created_at,
       count(DISTINCT c.id) AS total_clicks, count(DISTINCT c.ip) AS unique_clicks,
       timezone('UTC', max(c.clicked_at)) AS last_clicked_at
FROM l LEFT JOIN c ON c.link_id = l.id
GROUP BY l.id, l.code, l.long_url, l.mobile_number, l.campaign_button_name, l.label, l.created_at
