-- Sheet rows of the busiest tap button's tapper detail, latest tap first, capped at 150,000.
WITH target AS (SELECT button_name AS b FROM button_clicks GROUP BY 1 ORDER BY count(DISTINCT id) DESC, 1 LIMIT 1),
t AS (SELECT * FROM button_clicks WHERE button_name = (SELECT b FROM target)),
tapper AS (SELECT mobile_number, max(clicked_at) AS button_click FROM t WHERE mobile_number IS NOT NULL GROUP BY 1),
clicked AS (SELECT l.mobile_number, max(c.clicked_at) AS url_click
            FROM link_clicks c JOIN links l ON l.id = c.link_id
            WHERE l.campaign_button_name = (SELECT b FROM target) GROUP BY 1),
detail AS (SELECT tapper.mobile_number, tapper.button_click, clicked.url_click
           FROM tapper LEFT JOIN clicked ON clicked.mobile_number = tapper.mobile_number),
ordered AS (SELECT *, row_number() OVER (ORDER BY button_click DESC, mobile_number) AS pos FROM detail)
SELECT CAST(pos AS INTEGER) AS row_number, (SELECT b FROM target) AS campaign_button, mobile_number AS mobile,
       strftime(timezone('UTC', button_click), '%Y-%m-%dT%H:%M:%S.%gZ') AS button_click, strftime(timezone('UTC', url_click), '%Y-%m-%dT%H:%M:%S.%gZ') AS url_click
FROM ordered WHERE pos <= 150000
UNION ALL
SELECT 150001, NULL, NULL, NULL, NULL FROM ordered WHERE pos = 150001
UNION ALL
SELECT 150002, NULL, '⚠ Export capped at 150,000 rows — use "Download CSV" for the complete dataset.', NULL, NULL
FROM ordered WHERE pos = 150001
