-- Codes for the valid link requests: five candidates each from a keyed hash
-- (seed 'clicktrail'), settled in rounds; a candidate stored in links, handed out in an
-- earlier round, or wanted by two requests in one round loses; NULL after five losses.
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
),
verdict AS (
SELECT request_id,
       CASE WHEN NOT coalesce(is_object, false) THEN 'invalid_json'
            WHEN coalesce(url, '') = '' THEN 'long_url_missing'
            WHEN NOT (regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*:')
                      AND (lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) NOT IN ('http', 'https', 'ftp', 'ws', 'wss')
                           OR regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+'))) THEN 'long_url_invalid'
            WHEN coalesce(mobile, '') = '' THEN 'mobile_missing'
       END AS reason
FROM f
),
valid AS (SELECT request_id FROM verdict WHERE reason IS NULL),
cand AS (
  SELECT request_id, attempt, substr('23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ', CAST('0x' || substr(h, 1, 4) AS INTEGER) % 56 + 1, 1) || substr('23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ', CAST('0x' || substr(h, 5, 4) AS INTEGER) % 56 + 1, 1) || substr('23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ', CAST('0x' || substr(h, 9, 4) AS INTEGER) % 56 + 1, 1) || substr('23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ', CAST('0x' || substr(h, 13, 4) AS INTEGER) % 56 + 1, 1) || substr('23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ', CAST('0x' || substr(h, 17, 4) AS INTEGER) % 56 + 1, 1) || substr('23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ', CAST('0x' || substr(h, 21, 4) AS INTEGER) % 56 + 1, 1) || substr('23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ', CAST('0x' || substr(h, 25, 4) AS INTEGER) % 56 + 1, 1) AS code
  FROM (SELECT request_id, a.attempt, sha256('clicktrail:' || request_id || ':' || CAST(a.attempt AS VARCHAR)) AS h
        FROM valid, range(1, 6) a(attempt))
),
free AS (SELECT * FROM cand c WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.code = c.code)),
round1 AS (
  SELECT request_id, code FROM (
    SELECT request_id, code, count(*) OVER (PARTITION BY code) AS wanted FROM free
    WHERE attempt = 1)
  WHERE wanted = 1
),
before_round2 AS (SELECT request_id, code FROM round1),
round2 AS (
  SELECT request_id, code FROM (
    SELECT request_id, code, count(*) OVER (PARTITION BY code) AS wanted FROM free
    WHERE attempt = 2
        AND request_id NOT IN (SELECT request_id FROM before_round2) AND code NOT IN (SELECT code FROM before_round2))
  WHERE wanted = 1
),
before_round3 AS (SELECT request_id, code FROM round1 UNION ALL SELECT request_id, code FROM round2),
round3 AS (
  SELECT request_id, code FROM (
    SELECT request_id, code, count(*) OVER (PARTITION BY code) AS wanted FROM free
    WHERE attempt = 3
        AND request_id NOT IN (SELECT request_id FROM before_round3) AND code NOT IN (SELECT code FROM before_round3))
  WHERE wanted = 1
),
before_round4 AS (SELECT request_id, code FROM round1 UNION ALL SELECT request_id, code FROM round2 UNION ALL SELECT request_id, code FROM round3),
round4 AS (
  SELECT request_id, code FROM (
    SELECT request_id, code, count(*) OVER (PARTITION BY code) AS wanted FROM free
    WHERE attempt = 4
        AND request_id NOT IN (SELECT request_id FROM before_round4) AND code NOT IN (SELECT code FROM before_round4))
  WHERE wanted = 1
),
before_round5 AS (SELECT request_id, code FROM round1 UNION ALL SELECT request_id, code FROM round2 UNION ALL SELECT request_id, code FROM round3 UNION ALL SELECT request_id, code FROM round4),
round5 AS (
  SELECT request_id, code FROM (
    SELECT request_id, code, count(*) OVER (PARTITION BY code) AS wanted FROM free
    WHERE attempt = 5
        AND request_id NOT IN (SELECT request_id FROM before_round5) AND code NOT IN (SELECT code FROM before_round5))
  WHERE wanted = 1
),
assigned AS (SELECT * FROM round1 UNION ALL SELECT * FROM round2 UNION ALL SELECT * FROM round3 UNION ALL SELECT * FROM round4 UNION ALL SELECT * FROM round5)
SELECT v.request_id, a.code FROM valid v LEFT JOIN assigned a USING (request_id)
