-- Every account, plus a 'default' account only when none is named exactly 'default'.
SELECT id, account_name, timezone('UTC', created_at) AS created_at FROM accounts
UNION ALL
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
         || substr(h, 21, 12), 'default', timezone('UTC', current_timestamp)
FROM (SELECT sha256('account' || chr(1) || 'default') AS h)
WHERE NOT EXISTS (SELECT 1 FROM accounts WHERE account_name = 'default')
