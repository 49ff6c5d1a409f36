-- New campaigns from complete requests: button named from the flow and the arrival
-- second, the earliest request (received_at, request_id) winning a name, names already
-- stored lost; the other flow's fields NULL; id derived from the request.
WITH r AS (SELECT DISTINCT request_id, received_at, account_id, body FROM campaign_requests),
p AS (SELECT request_id, received_at, account_id, body, coalesce(json_valid(body), false) AS ok FROM r),
o AS (
  SELECT request_id, received_at, account_id, CASE WHEN ok AND json_type(CASE WHEN ok THEN body END) = 'OBJECT'
            AND len(json_keys(CASE WHEN ok THEN body END)) = len(list_distinct(json_keys(CASE WHEN ok THEN body END)))
            THEN body END AS body
  FROM p
),
f AS (
  SELECT request_id, received_at, account_id, body,
         CASE WHEN json_type(body, '$.flow_type') = 'VARCHAR' AND json_extract_string(body, '$.flow_type') IN ('CTA', 'QR')
              THEN json_extract_string(body, '$.flow_type') END AS flow
  FROM o
),
m AS (
  SELECT request_id, received_at, account_id, body, flow, CASE WHEN body IS NOT NULL THEN list_filter([
    CASE WHEN (json_type(body, '$.campaign_name') IS NULL OR json_type(body, '$.campaign_name') = 'NULL' OR (json_type(body, '$.campaign_name') = 'VARCHAR' AND json_extract_string(body, '$.campaign_name') = '') OR (json_type(body, '$.campaign_name') = 'BOOLEAN' AND json_extract_string(body, '$.campaign_name') = 'false') OR (json_type(body, '$.campaign_name') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.campaign_name') AS DOUBLE) = 0)) THEN 'campaign_name' END,
    CASE WHEN flow IS NULL THEN 'flow_type' END,
    CASE WHEN (json_type(body, '$.l1_media_url') IS NULL OR json_type(body, '$.l1_media_url') = 'NULL' OR (json_type(body, '$.l1_media_url') = 'VARCHAR' AND json_extract_string(body, '$.l1_media_url') = '') OR (json_type(body, '$.l1_media_url') = 'BOOLEAN' AND json_extract_string(body, '$.l1_media_url') = 'false') OR (json_type(body, '$.l1_media_url') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.l1_media_url') AS DOUBLE) = 0)) THEN 'l1_media_url' END,
    CASE WHEN (json_type(body, '$.l1_message_body') IS NULL OR json_type(body, '$.l1_message_body') = 'NULL' OR (json_type(body, '$.l1_message_body') = 'VARCHAR' AND json_extract_string(body, '$.l1_message_body') = '') OR (json_type(body, '$.l1_message_body') = 'BOOLEAN' AND json_extract_string(body, '$.l1_message_body') = 'false') OR (json_type(body, '$.l1_message_body') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.l1_message_body') AS DOUBLE) = 0)) THEN 'l1_message_body' END,
    CASE WHEN flow = 'CTA' AND (json_type(body, '$.l1_cta_url') IS NULL OR json_type(body, '$.l1_cta_url') = 'NULL' OR (json_type(body, '$.l1_cta_url') = 'VARCHAR' AND json_extract_string(body, '$.l1_cta_url') = '') OR (json_type(body, '$.l1_cta_url') = 'BOOLEAN' AND json_extract_string(body, '$.l1_cta_url') = 'false') OR (json_type(body, '$.l1_cta_url') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.l1_cta_url') AS DOUBLE) = 0)) THEN 'l1_cta_url' END,
    CASE WHEN flow = 'CTA' AND (json_type(body, '$.l1_cta_name') IS NULL OR json_type(body, '$.l1_cta_name') = 'NULL' OR (json_type(body, '$.l1_cta_name') = 'VARCHAR' AND json_extract_string(body, '$.l1_cta_name') = '') OR (json_type(body, '$.l1_cta_name') = 'BOOLEAN' AND json_extract_string(body, '$.l1_cta_name') = 'false') OR (json_type(body, '$.l1_cta_name') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.l1_cta_name') AS DOUBLE) = 0)) THEN 'l1_cta_name' END,
    CASE WHEN flow = 'QR' AND (json_type(body, '$.l2_media_url') IS NULL OR json_type(body, '$.l2_media_url') = 'NULL' OR (json_type(body, '$.l2_media_url') = 'VARCHAR' AND json_extract_string(body, '$.l2_media_url') = '') OR (json_type(body, '$.l2_media_url') = 'BOOLEAN' AND json_extract_string(body, '$.l2_media_url') = 'false') OR (json_type(body, '$.l2_media_url') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.l2_media_url') AS DOUBLE) = 0)) THEN 'l2_media_url' END,
    CASE WHEN flow = 'QR' AND (json_type(body, '$.l2_message_body') IS NULL OR json_type(body, '$.l2_message_body') = 'NULL' OR (json_type(body, '$.l2_message_body') = 'VARCHAR' AND json_extract_string(body, '$.l2_message_body') = '') OR (json_type(body, '$.l2_message_body') = 'BOOLEAN' AND json_extract_string(body, '$.l2_message_body') = 'false') OR (json_type(body, '$.l2_message_body') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.l2_message_body') AS DOUBLE) = 0)) THEN 'l2_message_body' END,
    CASE WHEN flow = 'QR' AND (json_type(body, '$.l2_cta_url') IS NULL OR json_type(body, '$.l2_cta_url') = 'NULL' OR (json_type(body, '$.l2_cta_url') = 'VARCHAR' AND json_extract_string(body, '$.l2_cta_url') = '') OR (json_type(body, '$.l2_cta_url') = 'BOOLEAN' AND json_extract_string(body, '$.l2_cta_url') = 'false') OR (json_type(body, '$.l2_cta_url') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.l2_cta_url') AS DOUBLE) = 0)) THEN 'l2_cta_url' END,
    CASE WHEN flow = 'QR' AND (json_type(body, '$.l2_cta_name') IS NULL OR json_type(body, '$.l2_cta_name') = 'NULL' OR (json_type(body, '$.l2_cta_name') = 'VARCHAR' AND json_extract_string(body, '$.l2_cta_name') = '') OR (json_type(body, '$.l2_cta_name') = 'BOOLEAN' AND json_extract_string(body, '$.l2_cta_name') = 'false') OR (json_type(body, '$.l2_cta_name') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.l2_cta_name') AS DOUBLE) = 0)) THEN 'l2_cta_name' END,
    CASE WHEN flow = 'QR' AND (json_type(body, '$.l12_button_bridge_name') IS NULL OR json_type(body, '$.l12_button_bridge_name') = 'NULL' OR (json_type(body, '$.l12_button_bridge_name') = 'VARCHAR' AND json_extract_string(body, '$.l12_button_bridge_name') = '') OR (json_type(body, '$.l12_button_bridge_name') = 'BOOLEAN' AND json_extract_string(body, '$.l12_button_bridge_name') = 'false') OR (json_type(body, '$.l12_button_bridge_name') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(json_extract_string(body, '$.l12_button_bridge_name') AS DOUBLE) = 0)) THEN 'l12_button_bridge_name' END
  ], lambda x: x IS NOT NULL) END AS missing
  FROM f
)
,
complete AS (
  SELECT request_id, received_at, account_id, json_extract_string(body, '$.campaign_name') AS campaign_name,
         json_extract_string(body, '$.flow_type') AS flow_type,
         json_extract_string(body, '$.l1_media_url') AS l1_media_url,
         json_extract_string(body, '$.l1_message_body') AS l1_message_body,
         CASE WHEN flow = 'CTA' THEN json_extract_string(body, '$.l1_cta_url') END AS l1_cta_url,
         CASE WHEN flow = 'CTA' THEN json_extract_string(body, '$.l1_cta_name') END AS l1_cta_name,
         CASE WHEN flow = 'QR' THEN json_extract_string(body, '$.l2_media_url') END AS l2_media_url,
         CASE WHEN flow = 'QR' THEN json_extract_string(body, '$.l2_message_body') END AS l2_message_body,
         CASE WHEN flow = 'QR' THEN json_extract_string(body, '$.l2_cta_url') END AS l2_cta_url,
         CASE WHEN flow = 'QR' THEN json_extract_string(body, '$.l2_cta_name') END AS l2_cta_name,
         CASE WHEN flow = 'QR' THEN json_extract_string(body, '$.l12_button_bridge_name') END AS l12_button_bridge_name,
         CASE flow WHEN 'CTA' THEN 'L1_campaign_CTA_' ELSE 'L2_campaign_QR_' END
           || strftime(timezone('UTC', received_at), '%Y%m%d_%H%M%S') AS button_name
  FROM m WHERE len(missing) = 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY button_name ORDER BY received_at, request_id) AS rk FROM complete
)
SELECT request_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
         || substr(h, 21, 12) AS id,
       campaign_name, button_name, flow_type, l1_media_url, l1_message_body, l1_cta_url, l1_cta_name, l2_media_url, l2_message_body, l2_cta_url, l2_cta_name, l12_button_bridge_name,
       timezone('UTC', received_at) AS created_at, account_id
FROM (SELECT *, sha256('campaign' || chr(1) || request_id) AS h FROM ranked) x
WHERE rk = 1 AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.button_name = x.button_name)
