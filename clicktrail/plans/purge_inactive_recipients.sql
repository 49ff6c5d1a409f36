-- Records of people without any activity in the last 180 days.
WITH sent AS (SELECT id, created_at AS moment, regexp_replace(mobile_number, '[^0-9]', '', 'g') AS person FROM links),
taps AS (SELECT id, clicked_at AS moment, regexp_replace(mobile_number, '[^0-9]', '', 'g') AS person FROM button_clicks),
happened AS (
  SELECT person, moment FROM sent UNION ALL SELECT person, moment FROM taps
  UNION ALL SELECT s.person, e.clicked_at FROM link_clicks e JOIN sent s ON s.id = e.link_id
),
latest AS (SELECT greatest((SELECT max(moment) FROM happened), (SELECT max(clicked_at) FROM link_clicks)) AS moment),
gone AS (
  SELECT person FROM happened WHERE person <> '' GROUP BY person
  HAVING epoch_us(max(moment)) < epoch_us((SELECT moment FROM latest)) - 180 * 86400000000
)
SELECT 'links' AS table_name, id FROM sent WHERE person IN (FROM gone)
UNION SELECT 'button_clicks', id FROM taps WHERE person IN (FROM gone)
UNION SELECT 'link_clicks', id FROM link_clicks WHERE link_id IN (SELECT id FROM sent WHERE person IN (FROM gone))
