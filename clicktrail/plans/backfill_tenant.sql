-- Each distinct campaign, link and tap with its tenant, NULL replaced by the default account.
WITH d AS (SELECT min(id) AS default_id FROM accounts WHERE account_name = 'default')
SELECT DISTINCT 'campaigns' AS table_name, id, coalesce(account_id, (SELECT default_id FROM d)) AS account_id FROM campaigns
UNION ALL
SELECT DISTINCT 'links', id, coalesce(account_id, (SELECT default_id FROM d)) FROM links
UNION ALL
SELECT DISTINCT 'button_clicks', id, coalesce(account_id, (SELECT default_id FROM d)) FROM button_clicks
