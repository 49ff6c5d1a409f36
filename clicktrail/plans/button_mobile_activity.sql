-- Identified taps and attributed clicks per (button, mobile), joined on both keys.
WITH t AS (SELECT DISTINCT id, button_name, mobile_number, clicked_at FROM button_clicks WHERE mobile_number IS NOT NULL),
ta AS (SELECT button_name AS b, mobile_number AS m, count(*) AS taps, min(clicked_at) AS ft, max(clicked_at) AS lt
       FROM t GROUP BY 1, 2),
c AS (SELECT DISTINCT c.id, l.campaign_button_name AS b, l.mobile_number AS m, c.clicked_at
      FROM link_clicks c JOIN links l ON l.id = c.link_id
      WHERE l.campaign_button_name IS NOT NULL AND l.mobile_number IS NOT NULL),
ca AS (SELECT b, m, count(*) AS clicks, min(clicked_at) AS fc, max(clicked_at) AS lc FROM c GROUP BY 1, 2)
SELECT coalesce(ta.b, ca.b) AS button_name, coalesce(ta.m, ca.m) AS mobile_number, coalesce(ta.taps, 0) AS taps,
       timezone('UTC', ta.ft) AS first_tap, timezone('UTC', ta.lt) AS last_tap, coalesce(ca.clicks, 0) AS clicks,
       timezone('UTC', ca.fc) AS first_click, timezone('UTC', ca.lc) AS last_click
FROM ta FULL OUTER JOIN ca ON ta.b = ca.b AND ta.m = ca.m
