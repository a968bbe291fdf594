-- Admission verdict of every folder of the current store.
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
                ELSE 'ok' END AS status
    FROM decoded
)
SELECT folder,
       count(*) AS n_files,
       count(*) FILTER (WHERE status IN ('bad_encoding', 'no_data', 'non_json')) AS n_failed,
       min(key) FILTER (WHERE status IN ('bad_encoding', 'no_data', 'non_json')) AS first_failed_key,
       arg_min(status, key) FILTER (WHERE status IN ('bad_encoding', 'no_data', 'non_json')) AS first_failure,
       count(*) FILTER (WHERE status IN ('bad_encoding', 'no_data', 'non_json')) = 0
           AND count(*) FILTER (WHERE status = 'ok') > 0 AS admitted
FROM checked
GROUP BY folder
