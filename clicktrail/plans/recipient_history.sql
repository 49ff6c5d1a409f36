-- What every person was sent and did, under the digits of their number.
WITH sent AS (SELECT *, regexp_replace(mobile_number, '[^0-9]', '', 'g') AS person FROM links),
tapped AS (
  SELECT regexp_replace(mobile_number, '[^0-9]', '', 'g') AS person, count(*) AS n, max(clicked_at) AS last
  FROM (SELECT DISTINCT id, mobile_number, clicked_at FROM button_clicks) GROUP BY 1
),
opened AS (
  SELECT person, count(*) AS n, max(clicked_at) AS last
  FROM (SELECT DISTINCT id, link_id, clicked_at FROM link_clicks) e JOIN sent ON sent.id = e.link_id GROUP BY 1
),
got AS (SELECT person, count(*) AS n, count(DISTINCT campaign_button_name) AS buttons, max(created_at) AS last FROM sent GROUP BY 1),
people AS (SELECT person FROM got UNION SELECT person FROM tapped)
SELECT p.person AS recipient, coalesce(got.n, 0), coalesce(got.buttons, 0), coalesce(tapped.n, 0), coalesce(opened.n, 0),
       timezone('UTC', got.last), timezone('UTC', tapped.last), timezone('UTC', opened.last)
FROM people p LEFT JOIN got USING (person) LEFT JOIN tapped USING (person) LEFT JOIN opened USING (person)
WHERE p.person <> ''
