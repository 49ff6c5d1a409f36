-- How soon the links of each button are opened, with the median by sorting.
WITH delays AS (
  SELECT l.id, l.campaign_button_name AS button_name,
         (SELECT min(epoch_us(e.clicked_at)) FROM link_clicks e WHERE e.link_id = l.id AND e.clicked_at >= l.created_at)
           - epoch_us(l.created_at) AS delay
  FROM links l WHERE l.campaign_button_name IS NOT NULL
)
SELECT button_name, count(*) AS links_sent, count(delay) AS links_opened,
       count(*) FILTER (delay <= 3600000000) AS opened_1h, count(*) FILTER (delay <= 86400000000) AS opened_1d,
       count(*) FILTER (delay <= 604800000000) AS opened_7d, median(CAST(delay AS DOUBLE)) / 1000000 AS median_seconds
FROM delays GROUP BY button_name
