-- First page (10 rows) of the catalogue, newest first, with serial numbers and the total.
WITH ordered AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, button_name) AS pos, count(*) OVER () AS total FROM campaigns
)
SELECT CAST(pos AS INTEGER) AS serial, campaign_name, button_name, flow_type, timezone('UTC', created_at) AS created_at,
       total AS total_count, 1 AS page, 10 AS page_size
FROM ordered WHERE pos <= 10
