-- Per link: stored fields, distinct clicks, distinct non-null click IPs and the latest click.
SELECT l.id, l.code, l.long_url, l.mobile_number, l.campaign_button_name, l.label,
       timezone('UTC', l.created_at) AS created_at,
       count(DISTINCT c.id) AS total_clicks, count(DISTINCT c.ip) AS unique_clicks,
       timezone('UTC', max(c.clicked_at)) AS last_clicked_at
FROM links l LEFT JOIN link_clicks c ON c.link_id = l.id
GROUP BY l.id, l.code, l.long_url, l.mobile_number, l.campaign_button_name, l.label, l.created_at
