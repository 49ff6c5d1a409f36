-- Per (button, identified tapper) with no click ever on a link of that button with that mobile.
WITH t AS (SELECT DISTINCT id, button_name, mobile_number, clicked_at FROM button_clicks WHERE mobile_number IS NOT NULL)
SELECT t.button_name, t.mobile_number, count(*) AS button_taps, timezone('UTC', min(t.clicked_at)) AS first_button_click,
       timezone('UTC', max(t.clicked_at)) AS last_button_click
FROM t
WHERE NOT EXISTS (
  SELECT 1 FROM link_clicks c JOIN links l ON l.id = c.link_id
  WHERE l.campaign_button_name = t.button_name AND l.mobile_number = t.mobile_number)
GROUP BY t.button_name, t.mobile_number
