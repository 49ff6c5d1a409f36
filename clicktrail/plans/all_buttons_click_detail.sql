-- Click detail of every link that names a button: a row per click, unclicked links once.
WITH k AS (SELECT * FROM links WHERE campaign_button_name IS NOT NULL),
c AS (SELECT DISTINCT id, link_id, clicked_at, ip, city, country, user_agent FROM link_clicks),
st AS (SELECT link_id, count(*) AS n, count(DISTINCT ip) AS u, max(clicked_at) AS m FROM c GROUP BY 1)
SELECT k.campaign_button_name, k.mobile_number, k.code, k.long_url, coalesce(st.n, 0) AS total_clicks,
       coalesce(st.u, 0) AS unique_clicks, timezone('UTC', st.m) AS last_clicked_at,
       timezone('UTC', k.created_at) AS created_at, timezone('UTC', c.clicked_at) AS clicked_at,
       c.ip, c.city, c.country, c.user_agent
FROM k LEFT JOIN st ON st.link_id = k.id LEFT JOIN c ON c.link_id = k.id
