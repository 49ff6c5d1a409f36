-- Per identified tapper of the button with the most distinct taps: latest tap and latest matching click.
WITH target AS (SELECT button_name AS b FROM button_clicks GROUP BY 1 ORDER BY count(DISTINCT id) DESC, 1 LIMIT 1),
t AS (SELECT * FROM button_clicks WHERE button_name = (SELECT b FROM target)),
tapper AS (SELECT mobile_number, max(clicked_at) AS button_click FROM t WHERE mobile_number IS NOT NULL GROUP BY 1),
clicked AS (SELECT l.mobile_number, max(c.clicked_at) AS url_click
            FROM link_clicks c JOIN links l ON l.id = c.link_id
            WHERE l.campaign_button_name = (SELECT b FROM target) GROUP BY 1),
detail AS (SELECT tapper.mobile_number, tapper.button_click, clicked.url_click
           FROM tapper LEFT JOIN clicked ON clicked.mobile_number = tapper.mobile_number)
SELECT mobile_number, timezone('UTC', button_click) AS button_click, timezone('UTC', url_click) AS url_click FROM detail
