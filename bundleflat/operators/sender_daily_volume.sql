-- Objects, bytes, JSON files and distinct keys per sender and UTC day, with the sender's name.
WITH d AS (
    SELECT string_split(object_key, '/')[2] AS sender_code,
           CAST(timezone('UTC', uploaded_at) AS DATE) AS day,
           object_key, size_bytes
    FROM delivered_objects
)
SELECT d.sender_code, d.day,
       any_value(regexp_replace(s.display_name, '^\s+|\s+$', '', 'g')) AS display_name,
       count(*) AS n_objects,
       sum(d.size_bytes) AS n_bytes,
       count(*) FILTER (WHERE suffix(d.object_key, '.json')) AS n_json,
       count(DISTINCT d.object_key) AS n_keys
FROM d LEFT JOIN senders s ON s.sender_code = d.sender_code
GROUP BY d.sender_code, d.day
