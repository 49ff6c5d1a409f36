-- Events and repeated rows of each event table on each UTC day.
SELECT 'link_clicks' AS table_name, CAST(timezone('UTC', clicked_at) AS DATE) AS day, count(DISTINCT id) AS events,
       count(*) - count(DISTINCT id) AS copies_removed
FROM link_clicks GROUP BY 2
UNION ALL
SELECT 'button_clicks', CAST(timezone('UTC', clicked_at) AS DATE), count(DISTINCT id), count(*) - count(DISTINCT id)
FROM button_clicks GROUP BY 2
