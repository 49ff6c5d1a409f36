-- First failing rule of each distinct link request: not one JSON object (repeated keys
-- included), URL missing, URL not absolute, mobile missing.
WITH r AS (SELECT DISTINCT request_id, body FROM link_requests),
p AS (
  SELECT request_id, body,
         coalesce(json_valid(body), false) AS ok
  FROM r
),
o AS (
  SELECT request_id, body,
         ok AND json_type(CASE WHEN ok THEN body END) = 'OBJECT'
            AND len(json_keys(CASE WHEN ok THEN body END)) = len(list_distinct(json_keys(CASE WHEN ok THEN body END))) AS is_object
  FROM p
),
f AS (
  SELECT request_id, is_object,
         CASE WHEN is_object AND json_type(body, '$.long_url') = 'VARCHAR' THEN json_extract_string(body, '$.long_url') END AS url,
         CASE WHEN is_object AND json_type(body, '$.mobile_number') = 'VARCHAR' THEN json_extract_string(body, '$.mobile_number') END AS mobile
  FROM o
)
SELECT request_id,
       CASE WHEN NOT coalesce(is_object, false) THEN 'invalid_json'
            WHEN coalesce(url, '') = '' THEN 'long_url_missing'
            WHEN NOT (regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*:')
                      AND (lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) NOT IN ('http', 'https', 'ftp', 'ws', 'wss')
                           OR regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+'))) THEN 'long_url_invalid'
            WHEN coalesce(mobile, '') = '' THEN 'mobile_missing'
       END AS reason
FROM f
