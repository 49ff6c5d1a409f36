-- First page (1,000 rows) of the busiest button's click detail in its fixed order.
WITH target AS (
  SELECT campaign_button_name AS b FROM links WHERE campaign_button_name IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), k AS (SELECT * FROM links WHERE campaign_button_name = (SELECT b FROM target)),
c AS (SELECT DISTINCT id, link_id, clicked_at, ip, city, country, user_agent FROM link_clicks
      WHERE link_id IN (SELECT id FROM k)),
st AS (SELECT link_id, count(*) AS n, count(DISTINCT ip) AS u, max(clicked_at) AS m FROM c GROUP BY 1),
detail AS (
  SELECT k.mobile_number, k.code, k.long_url, coalesce(st.n, 0) AS total_clicks, coalesce(st.u, 0) AS unique_clicks,
         st.m AS last_clicked_at, k.created_at, c.clicked_at, c.ip, c.city, c.country, c.user_agent, c.id AS click_id
  FROM k LEFT JOIN st ON st.link_id = k.id LEFT JOIN c ON c.link_id = k.id
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, clicked_at DESC NULLS LAST, code, click_id) AS pos,
         count(*) OVER () AS total
  FROM detail
)
SELECT CAST(pos AS INTEGER) AS row_number, mobile_number, code, long_url, total_clicks, unique_clicks,
       timezone('UTC', last_clicked_at) AS last_clicked_at, timezone('UTC', created_at) AS created_at,
       timezone('UTC', clicked_at) AS clicked_at, ip, city, country, user_agent, total AS total_count
FROM ordered WHERE pos <= 1000
