-- A tap for each distinct readable request naming a stored button, with the button's tenant.
WITH r AS (SELECT DISTINCT request_id, received_at, method, query, body FROM tap_requests),
pairs AS (
  SELECT request_id,
         list_transform(string_split(coalesce(query, ''), '&'), lambda p: struct_pack(
           k := url_decode(replace(CASE WHEN strpos(p, '=') > 0 THEN left(p, strpos(p, '=') - 1) ELSE p END, '+', ' ')),
           v := CASE WHEN strpos(p, '=') > 0 THEN url_decode(replace(substr(p, strpos(p, '=') + 1), '+', ' ')) ELSE '' END)) AS kv
  FROM r
),
b AS (
  SELECT r.request_id, r.method, r.received_at, upper(r.method) AS m, pairs.kv,
         coalesce(json_valid(r.body), false) AS ok, r.body
  FROM r JOIN pairs USING (request_id)
),
o AS (
  SELECT *, ok AND json_type(CASE WHEN ok THEN body END) = 'OBJECT'
              AND len(json_keys(CASE WHEN ok THEN body END)) = len(list_distinct(json_keys(CASE WHEN ok THEN body END))) AS is_object
  FROM b
),
parsed AS (
  SELECT request_id, method, received_at, m = 'POST' AND NOT ok AS bad_json,
         CASE WHEN m = 'GET' THEN list_filter(kv, lambda x: x.k = 'button_name')[1].v
              WHEN m = 'POST' AND is_object AND json_type(body, '$.button_name') = 'VARCHAR'
                THEN json_extract_string(body, '$.button_name') END AS button_name,
         nullif(CASE WHEN m = 'GET' THEN list_filter(kv, lambda x: x.k = 'mobile_number')[1].v
                     WHEN m = 'POST' AND is_object AND json_type(body, '$.mobile_number') = 'VARCHAR'
                       THEN json_extract_string(body, '$.mobile_number') END, '') AS mobile_number
  FROM o
),
verdict AS (
  SELECT request_id, method, received_at,
         CASE WHEN NOT bad_json THEN button_name END AS button_name,
         CASE WHEN NOT bad_json THEN mobile_number END AS mobile_number,
         CASE WHEN bad_json THEN 'invalid_json' WHEN coalesce(button_name, '') = '' THEN 'button_required' END AS reason
  FROM parsed
),
buttons AS (
  SELECT button_name, account_id FROM (
    SELECT *, row_number() OVER (PARTITION BY button_name ORDER BY created_at DESC, id) AS rn FROM campaigns) WHERE rn = 1
)
SELECT v.request_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
         || substr(h, 21, 12) AS id,
       v.button_name, v.mobile_number, timezone('UTC', v.received_at) AS clicked_at, c.account_id
FROM (SELECT *, sha256('tap' || chr(1) || request_id) AS h FROM verdict WHERE reason IS NULL) v
JOIN buttons c ON c.button_name = v.button_name
