-- Links opened by the number of links that the same person had got in the 7 days before.
WITH sent AS (
  SELECT id, regexp_replace(mobile_number, '[^0-9]', '', 'g') AS person, epoch_us(created_at) AS at FROM links
),
looked AS (
  SELECT a.id, a.id IN (SELECT link_id FROM link_clicks) AS opened,
         (SELECT count(*) FROM sent b WHERE b.person = a.person AND b.at < a.at AND b.at >= a.at - 604800000000) AS earlier
  FROM sent a WHERE a.person <> ''
)
SELECT earlier AS earlier_links, count(*) AS links_sent, count(*) FILTER (opened) AS links_opened,
       count(*) FILTER (opened) / count(*) AS open_rate
FROM looked GROUP BY earlier
