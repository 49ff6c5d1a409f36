-- Per account (and the NULL tenant when untenanted rows exist): campaigns, links,
-- distinct taps and distinct clicks owned.
WITH keys AS (
  SELECT id AS account_id FROM accounts
  UNION SELECT account_id FROM campaigns UNION SELECT account_id FROM links
  UNION SELECT account_id FROM button_clicks UNION SELECT account_id FROM link_clicks
),
c AS (SELECT account_id, count(*) AS n FROM campaigns GROUP BY 1),
l AS (SELECT account_id, count(*) AS n FROM links GROUP BY 1),
t AS (SELECT account_id, count(DISTINCT id) AS n FROM button_clicks GROUP BY 1),
k AS (SELECT account_id, count(DISTINCT id) AS n FROM link_clicks GROUP BY 1)
SELECT keys.account_id, a.account_name, coalesce(c.n, 0) AS campaigns, coalesce(l.n, 0) AS links,
       coalesce(t.n, 0) AS taps, coalesce(k.n, 0) AS clicks
FROM keys
LEFT JOIN accounts a ON a.id = keys.account_id
LEFT JOIN c ON c.account_id IS NOT DISTINCT FROM keys.account_id
LEFT JOIN l ON l.account_id IS NOT DISTINCT FROM keys.account_id
LEFT JOIN t ON t.account_id IS NOT DISTINCT FROM keys.account_id
LEFT JOIN k ON k.account_id IS NOT DISTINCT FROM keys.account_id
