-- Each distinct click with its own tenant, else its link's.
SELECT DISTINCT c.id, c.link_id, coalesce(c.account_id, l.account_id) AS account_id
FROM link_clicks c LEFT JOIN links l ON l.id = c.link_id
