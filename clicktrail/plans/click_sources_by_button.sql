-- Per button (links without one under a label), referrer host and country: distinct clicks.
SELECT coalesce(l.campaign_button_name, '(no campaign button)') AS campaign_button_name,
       coalesce(nullif(lower(regexp_extract(coalesce(c.referrer, ''), '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), ''),
                '(direct)') AS referrer_host,
       coalesce(nullif(upper(c.country), ''), '(unknown)') AS country,
       count(DISTINCT c.id) AS clicks
FROM link_clicks c JOIN links l ON l.id = c.link_id
GROUP BY 1, 2, 3
