-- Per (button, identified tapper): latest tap and latest click on a link of that button with that mobile.
WITH tapper AS (SELECT button_name, mobile_number, max(clicked_at) AS button_click FROM button_clicks
                WHERE mobile_number IS NOT NULL GROUP BY 1, 2),
clicked AS (SELECT l.campaign_button_name AS b, l.mobile_number AS m, max(c.clicked_at) AS url_click
            FROM link_clicks c JOIN links l ON l.id = c.link_id GROUP BY 1, 2)
SELECT tapper.button_name, tapper.mobile_number, timezone('UTC', tapper.button_click) AS button_click,
       timezone('UTC', clicked.url_click) AS url_click
FROM tapper LEFT JOIN clicked ON clicked.b = tapper.button_name AND clicked.m = tapper.mobile_number
