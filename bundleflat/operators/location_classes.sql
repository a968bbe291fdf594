-- Each process request's location classified from the keys stored at request time.
WITH r AS (
    SELECT request_id, requested_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.location') = 'VARCHAR'
                THEN regexp_replace(json_extract_string(body, '$.location'), '/$', '') END AS location
    FROM process_requests
), counted AS (
    SELECT request_id, location,
           (SELECT count(DISTINCT o.object_key) FROM delivered_objects o
             WHERE o.uploaded_at <= r.requested_at AND starts_with(o.object_key, r.location || '/')) AS n_inside,
           (SELECT count(DISTINCT o.object_key) FROM delivered_objects o
             WHERE o.uploaded_at <= r.requested_at AND o.object_key IN (r.location, r.location || '.json')) AS n_itself
    FROM r
)
SELECT request_id, location,
       CASE WHEN location IS NULL THEN NULL ELSE n_inside END AS n_inside,
       CASE WHEN location IS NULL THEN NULL ELSE n_itself END AS n_itself,
       CASE WHEN location IS NULL THEN 'bad_request'
            WHEN n_inside = 0 AND n_itself = 0 THEN 'no_data'
            WHEN n_inside = 0 THEN 'not_a_folder'
            ELSE 'ok' END AS status
FROM counted
