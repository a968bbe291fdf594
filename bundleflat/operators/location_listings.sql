-- The keys each process request's location covers as of its time, with the version chosen.
WITH r AS (
    SELECT request_id, requested_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.location') = 'VARCHAR'
                THEN regexp_replace(json_extract_string(body, '$.location'), '/$', '') END AS location
    FROM process_requests
), seen AS (
    SELECT r.request_id, o.object_key, o.object_id, o.size_bytes,
           row_number() OVER (PARTITION BY r.request_id, o.object_key ORDER BY o.uploaded_at DESC, o.object_id DESC) AS rn
    FROM r JOIN delivered_objects o
      ON r.location IS NOT NULL AND o.uploaded_at <= r.requested_at AND starts_with(o.object_key, r.location || '/')
)
SELECT request_id, object_key, object_id, size_bytes FROM seen WHERE rn = 1
