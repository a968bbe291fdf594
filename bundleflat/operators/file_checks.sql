-- Admission status, parent folder and line count of every current object.
WITH cur AS (
    SELECT * FROM delivered_objects
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, object_id DESC) = 1
), decoded AS (
    SELECT object_key, content_type, try(decode(content)) AS body FROM cur
), checked AS (
    SELECT object_key AS key,
           CASE WHEN strpos(object_key, '/') > 0 THEN regexp_extract(object_key, '(?s)^(.*)/[^/]*$', 1) ELSE '' END AS folder,
           CASE WHEN NOT suffix(object_key, '.json') THEN 'skipped'
                WHEN body IS NULL THEN 'bad_encoding'
                WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'no_data'
                WHEN content_type IS DISTINCT FROM 'application/json' THEN 'non_json'
                ELSE 'ok' END AS status,
           body
    FROM decoded
)
SELECT key, folder,
       CASE WHEN status IN ('skipped', 'bad_encoding') THEN NULL
            ELSE CAST(length(body) - length(replace(body, chr(10), '')) - 1 AS BIGINT) END AS line_count,
       status
FROM checked
