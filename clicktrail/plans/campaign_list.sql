-- The whole campaign catalogue (no filters).
SELECT campaign_name, button_name, flow_type, timezone('UTC', created_at) AS created_at FROM campaigns
