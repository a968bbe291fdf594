-- Pairs of current folders where one is a raw text prefix of the other, not followed by '/'.
WITH cur AS (
    SELECT * FROM delivered_objects
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, object_id DESC) = 1
), f AS (
    SELECT DISTINCT CASE WHEN strpos(object_key, '/') > 0 THEN regexp_extract(object_key, '(?s)^(.*)/[^/]*$', 1) ELSE '' END AS folder
    FROM cur
)
SELECT a.folder, b.folder AS other_folder
FROM f a JOIN f b
  ON a.folder <> b.folder AND starts_with(b.folder, a.folder) AND substr(b.folder, length(a.folder) + 1, 1) <> '/'
