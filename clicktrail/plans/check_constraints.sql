-- Every key, unique, not-null, check and reference violation of the stored tables.
WITH v AS (
  SELECT 'links' AS t, 'primary_key' AS r, id AS k FROM links GROUP BY id HAVING count(*) > 1 OR id IS NULL
  UNION ALL SELECT 'link_clicks', 'primary_key', id FROM link_clicks GROUP BY id HAVING count(*) > 1 OR id IS NULL
  UNION ALL SELECT 'campaigns', 'primary_key', id FROM campaigns GROUP BY id HAVING count(*) > 1 OR id IS NULL
  UNION ALL SELECT 'button_clicks', 'primary_key', id FROM button_clicks GROUP BY id HAVING count(*) > 1 OR id IS NULL
  UNION ALL SELECT 'accounts', 'primary_key', id FROM accounts GROUP BY id HAVING count(*) > 1 OR id IS NULL
  UNION ALL SELECT 'links', 'unique:code', code FROM links WHERE code IS NOT NULL GROUP BY code HAVING count(DISTINCT id) > 1
  UNION ALL SELECT 'campaigns', 'unique:button_name', button_name FROM campaigns WHERE button_name IS NOT NULL
            GROUP BY button_name HAVING count(DISTINCT id) > 1
  UNION ALL SELECT 'accounts', 'unique:account_name', account_name FROM accounts WHERE account_name IS NOT NULL
            GROUP BY account_name HAVING count(DISTINCT id) > 1
  UNION ALL SELECT 'links', 'not_null:id', id FROM links WHERE id IS NULL
  UNION ALL SELECT 'links', 'not_null:code', id FROM links WHERE code IS NULL
  UNION ALL SELECT 'links', 'not_null:long_url', id FROM links WHERE long_url IS NULL
  UNION ALL SELECT 'links', 'not_null:created_at', id FROM links WHERE created_at IS NULL
  UNION ALL SELECT 'links', 'not_null:account_id', id FROM links WHERE account_id IS NULL
  UNION ALL SELECT 'link_clicks', 'not_null:id', id FROM link_clicks WHERE id IS NULL
  UNION ALL SELECT 'link_clicks', 'not_null:link_id', id FROM link_clicks WHERE link_id IS NULL
  UNION ALL SELECT 'link_clicks', 'not_null:clicked_at', id FROM link_clicks WHERE clicked_at IS NULL
  UNION ALL SELECT 'link_clicks', 'not_null:account_id', id FROM link_clicks WHERE account_id IS NULL
  UNION ALL SELECT 'campaigns', 'not_null:id', id FROM campaigns WHERE id IS NULL
  UNION ALL SELECT 'campaigns', 'not_null:campaign_name', id FROM campaigns WHERE campaign_name IS NULL
  UNION ALL SELECT 'campaigns', 'not_null:button_name', id FROM campaigns WHERE button_name IS NULL
  UNION ALL SELECT 'campaigns', 'not_null:flow_type', id FROM campaigns WHERE flow_type IS NULL
  UNION ALL SELECT 'campaigns', 'not_null:l1_media_url', id FROM campaigns WHERE l1_media_url IS NULL
  UNION ALL SELECT 'campaigns', 'not_null:l1_message_body', id FROM campaigns WHERE l1_message_body IS NULL
  UNION ALL SELECT 'campaigns', 'not_null:created_at', id FROM campaigns WHERE created_at IS NULL
  UNION ALL SELECT 'campaigns', 'not_null:account_id', id FROM campaigns WHERE account_id IS NULL
  UNION ALL SELECT 'button_clicks', 'not_null:id', id FROM button_clicks WHERE id IS NULL
  UNION ALL SELECT 'button_clicks', 'not_null:button_name', id FROM button_clicks WHERE button_name IS NULL
  UNION ALL SELECT 'button_clicks', 'not_null:clicked_at', id FROM button_clicks WHERE clicked_at IS NULL
  UNION ALL SELECT 'button_clicks', 'not_null:account_id', id FROM button_clicks WHERE account_id IS NULL
  UNION ALL SELECT 'accounts', 'not_null:id', id FROM accounts WHERE id IS NULL
  UNION ALL SELECT 'accounts', 'not_null:account_name', id FROM accounts WHERE account_name IS NULL
  UNION ALL SELECT 'accounts', 'not_null:created_at', id FROM accounts WHERE created_at IS NULL
  UNION ALL SELECT 'campaigns', 'check:flow_type', id FROM campaigns WHERE flow_type NOT IN ('CTA', 'QR')
  UNION ALL SELECT 'link_clicks', 'foreign_key:link_id', c.id FROM link_clicks c
            WHERE c.link_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM links l WHERE l.id = c.link_id)
  UNION ALL SELECT 'links', 'foreign_key:account_id', x.id FROM links x
            WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = x.account_id)
  UNION ALL SELECT 'link_clicks', 'foreign_key:account_id', x.id FROM link_clicks x
            WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = x.account_id)
  UNION ALL SELECT 'campaigns', 'foreign_key:account_id', x.id FROM campaigns x
            WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = x.account_id)
  UNION ALL SELECT 'button_clicks', 'foreign_key:account_id', x.id FROM button_clicks x
            WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = x.account_id)
)
SELECT DISTINCT t AS table_name, r AS rule, k AS key FROM v
