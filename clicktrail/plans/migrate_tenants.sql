-- Rows whose tenant the migration sets: untenanted campaigns, links and taps take the default
-- account (seeded when absent); untenanted clicks take their link's tenant after that.
WITH d AS (
  SELECT coalesce(
    (SELECT min(id) FROM accounts WHERE account_name = 'default'),
    (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
            || substr(h, 21, 12) FROM (SELECT sha256('account' || chr(1) || 'default') AS h))) AS default_id
)
SELECT DISTINCT 'campaigns' AS table_name, id, (SELECT default_id FROM d) AS account_id FROM campaigns WHERE account_id IS NULL
UNION ALL
SELECT DISTINCT 'links', id, (SELECT default_id FROM d) FROM links WHERE account_id IS NULL
UNION ALL
SELECT DISTINCT 'button_clicks', id, (SELECT default_id FROM d) FROM button_clicks WHERE account_id IS NULL
UNION ALL
SELECT DISTINCT 'link_clicks', c.id, coalesce(l.account_id, (SELECT default_id FROM d))
FROM link_clicks c JOIN links l ON l.id = c.link_id
WHERE c.account_id IS NULL
