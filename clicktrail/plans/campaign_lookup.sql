-- With no arguments: the newest campaign of all (ties: smallest id).
SELECT id, campaign_name, button_name, flow_type, l1_media_url, l1_message_body, l1_cta_url, l1_cta_name,
       l2_media_url, l2_message_body, l2_cta_url, l2_cta_name, l12_button_bridge_name,
       timezone('UTC', created_at) AS created_at, account_id
FROM campaigns ORDER BY created_at DESC, id LIMIT 1
