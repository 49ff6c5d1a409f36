-- Extension and size check of every stored media file.
WITH named AS (
  SELECT path, length, lower(regexp_extract(url_decode(regexp_extract(path, '[^/]*$')), '[^.]*$')) AS extension
  FROM media_files
)
SELECT path, extension, round(length / 1048576.0, 2) AS size_mb,
       extension IN ('jpg', 'jpeg', 'png', 'pdf', 'mp4', 'mov', 'webm') AND length <= 5242880 AS accepted,
       CASE WHEN extension NOT IN ('jpg', 'jpeg', 'png', 'pdf', 'mp4', 'mov', 'webm') THEN 'bad_extension'
            WHEN length > 5242880 THEN 'too_large' END AS reason
FROM named
