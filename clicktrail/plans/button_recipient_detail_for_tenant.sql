-- Tapper detail of one tenant (most distinct taps) and its busiest tap button, tenant rows only.
WITH tenant AS (
  SELECT account_id FROM button_clicks WHERE account_id IS NOT NULL
  GROUP BY 1 ORDER BY count(DISTINCT id) DESC, 1 LIMIT 1
),
tt AS (SELECT * FROM button_clicks WHERE account_id = (SELECT account_id FROM tenant)),
target AS (SELECT button_name AS b FROM tt GROUP BY 1 ORDER BY count(DISTINCT id) DESC, 1 LIMIT 1),
t AS (SELECT * FROM tt WHERE button_name = (SELECT b FROM target)),
tapper AS (SELECT mobile_number, max(clicked_at) AS button_click FROM t WHERE mobile_number IS NOT NULL GROUP BY 1),
clicked AS (SELECT l.mobile_number, max(c.clicked_at) AS url_click
            FROM link_clicks c JOIN links l ON l.id = c.link_id
            WHERE l.campaign_button_name = (SELECT b FROM target)
              AND l.account_id = (SELECT account_id FROM tenant) AND c.account_id = (SELECT account_id FROM tenant)
            GROUP BY 1)
SELECT tapper.mobile_number, timezone('UTC', tapper.button_click) AS button_click,
       timezone('UTC', clicked.url_click) AS url_click
FROM tapper LEFT JOIN clicked ON clicked.mobile_number = tapper.mobile_number
