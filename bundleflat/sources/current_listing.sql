-- The store's current listing: the newest version of every key, with its version count.
SELECT object_key, object_id, size_bytes, content_type, uploaded_at, etag, n_versions
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY object_key) AS n_versions,
           row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, object_id DESC) AS rn
    FROM delivered_objects
)
WHERE rn = 1
