-- Identified tappers of the busiest tap button who never clicked one of its links.
WITH target AS (SELECT button_name AS b FROM button_clicks GROUP BY 1 ORDER BY count(DISTINCT id) DESC, 1 LIMIT 1),
t AS (SELECT DISTINCT id, mobile_number, clicked_at FROM button_clicks
      WHERE button_name = (SELECT b FROM target) AND mobile_number IS NOT NULL)
SELECT t.mobile_number, count(*) AS button_taps, timezone('UTC', min(t.clicked_at)) AS first_button_click,
       timezone('UTC', max(t.clicked_at)) AS last_button_click
FROM t
WHERE NOT EXISTS (
  SELECT 1 FROM link_clicks c JOIN links l ON l.id = c.link_id
  WHERE l.campaign_button_name = (SELECT b FROM target) AND l.mobile_number = t.mobile_number)
GROUP BY t.mobile_number
