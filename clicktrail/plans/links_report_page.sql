-- First page (25 rows) of the links report, newest links first, with totals.
WITH report AS (
  SELECT l.id, l.code, l.long_url, l.mobile_number, l.campaign_button_name, l.label, l.created_at,
         count(DISTINCT c.id) AS total_clicks, count(DISTINCT c.ip) AS unique_clicks,
         max(c.clicked_at) AS last_clicked_at
  FROM links l LEFT JOIN link_clicks c ON c.link_id = l.id
  GROUP BY l.id, l.code, l.long_url, l.mobile_number, l.campaign_button_name, l.label, l.created_at
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id) AS pos, count(*) OVER () AS total FROM report
)
SELECT CAST(pos AS INTEGER) AS row_number, id, code, long_url, mobile_number, campaign_button_name, label,
       timezone('UTC', created_at) AS created_at, total_clicks, unique_clicks,
       timezone('UTC', last_clicked_at) AS last_clicked_at, total AS total_count, 1 AS page, 25 AS page_size,
       CAST(greatest(1, ceil(total / 25)) AS INTEGER) AS total_pages
FROM ordered WHERE pos <= 25
