-- Every row of the links report (all-time clicks), renamed for export, times as ISO text.
WITH report AS (
  SELECT l.id, l.code, l.long_url, l.mobile_number, l.campaign_button_name, l.created_at,
         count(DISTINCT c.id) AS total_clicks, count(DISTINCT c.ip) AS unique_clicks, max(c.clicked_at) AS last_clicked_at
  FROM links l LEFT JOIN link_clicks c ON c.link_id = l.id
  GROUP BY l.id, l.code, l.long_url, l.mobile_number, l.campaign_button_name, l.created_at
)
SELECT mobile_number AS mobile, campaign_button_name AS campaign_button, code AS short_code, long_url AS destination_url,
       total_clicks, unique_clicks AS unique_clicks_by_ip, strftime(timezone('UTC', last_clicked_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_click,
       strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS created
FROM report
