-- Per button (links without one grouped under a label) and UTC day: distinct clicks,
-- distinct clicked links and distinct non-null IPs.
SELECT coalesce(l.campaign_button_name, '(no campaign button)') AS campaign_button_name,
       CAST(timezone('UTC', c.clicked_at) AS DATE) AS day,
       count(DISTINCT c.id) AS clicks, count(DISTINCT c.link_id) AS clicked_links, count(DISTINCT c.ip) AS unique_ips
FROM link_clicks c JOIN links l ON l.id = c.link_id
GROUP BY 1, 2
