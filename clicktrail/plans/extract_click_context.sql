-- Client address and context of each distinct hit, read from its headers (names ignore case).
WITH ctx AS (
  SELECT request_id, received_at, code,
         list_filter(headers, lambda x: lower(x.name) = 'x-forwarded-for')[1].value AS xff,
         list_filter(headers, lambda x: lower(x.name) = 'x-real-ip')[1].value AS real_ip,
         list_filter(headers, lambda x: lower(x.name) = 'user-agent')[1].value AS ua,
         list_filter(headers, lambda x: lower(x.name) = 'referer')[1].value AS ref,
         list_filter(headers, lambda x: lower(x.name) = 'x-vercel-ip-country')[1].value AS ctry,
         list_filter(headers, lambda x: lower(x.name) = 'x-vercel-ip-city')[1].value AS cty
  FROM (SELECT DISTINCT ON (request_id) * FROM redirect_hits)
), context AS (
  SELECT request_id, received_at, code,
         coalesce(nullif(regexp_replace(split_part(xff, ',', 1), '^\s+|\s+$', '', 'g'), ''), nullif(real_ip, '')) AS ip,
         nullif(ua, '') AS user_agent, nullif(ref, '') AS referrer, nullif(ctry, '') AS country, nullif(cty, '') AS city
  FROM ctx
)
SELECT request_id, ip, user_agent, referrer, country, city FROM context
