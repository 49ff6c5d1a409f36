-- The newest campaign of each byte-exact name (ties: smallest id).
SELECT campaign_name, id, button_name, flow_type, timezone('UTC', created_at) AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY campaign_name ORDER BY created_at DESC, id) AS rn FROM campaigns)
WHERE rn = 1
