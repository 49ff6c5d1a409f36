-- Each distinct hit with the link whose code equals the requested code byte for byte.
SELECT h.request_id, h.code, l.id AS link_id, l.long_url
FROM (SELECT DISTINCT request_id, code FROM redirect_hits) h
LEFT JOIN links l ON l.code = h.code
