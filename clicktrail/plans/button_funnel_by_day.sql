-- Taps, clicks and new conversions of each button on each UTC day.
WITH taps AS (SELECT DISTINCT id, button_name, mobile_number, clicked_at FROM button_clicks),
opens AS (
  SELECT e.id, l.campaign_button_name AS button_name, l.mobile_number, e.clicked_at
  FROM (SELECT DISTINCT id, link_id, clicked_at FROM link_clicks) e
  JOIN links l ON l.id = e.link_id AND l.campaign_button_name IS NOT NULL
),
conversions AS (
  SELECT button_name, CAST(timezone('UTC', greatest(tap, opened)) AS DATE) AS day
  FROM (SELECT button_name, mobile_number, min(clicked_at) AS tap FROM taps GROUP BY ALL)
  JOIN (SELECT button_name, mobile_number, min(clicked_at) AS opened FROM opens GROUP BY ALL) USING (button_name, mobile_number)
),
happenings AS (
  SELECT button_name, CAST(timezone('UTC', clicked_at) AS DATE) AS day, 1 AS t, 0 AS c, 0 AS n FROM taps
  UNION ALL SELECT button_name, CAST(timezone('UTC', clicked_at) AS DATE), 0, 1, 0 FROM opens
  UNION ALL SELECT button_name, day, 0, 0, 1 FROM conversions
)
SELECT button_name, day, sum(t) AS taps, sum(c) AS clicks, sum(n) AS new_converted FROM happenings GROUP BY button_name, day
