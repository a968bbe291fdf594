-- Per registered sender: folders, admitted folders and failing files by kind.
WITH cur AS (
    SELECT * FROM delivered_objects
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, object_id DESC) = 1
), decoded AS (
    SELECT object_key, content_type, try(decode(content)) AS body FROM cur
), checked AS (
    SELECT CASE WHEN strpos(object_key, '/') > 0 THEN regexp_extract(object_key, '(?s)^(.*)/[^/]*$', 1) ELSE '' END AS folder,
           CASE WHEN NOT suffix(object_key, '.json') THEN 'skipped'
                WHEN body IS NULL THEN 'bad_encoding'
                WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'no_data'
                WHEN content_type IS DISTINCT FROM 'application/json' THEN 'non_json'
                ELSE 'ok' END AS status
    FROM decoded
), folders AS (
    SELECT folder, string_split(folder, '/')[2] AS sender_code,
           count(*) FILTER (WHERE status IN ('bad_encoding', 'no_data', 'non_json')) = 0
               AND count(*) FILTER (WHERE status = 'ok') > 0 AS admitted,
           count(*) FILTER (WHERE status = 'bad_encoding') AS n_bad_encoding,
           count(*) FILTER (WHERE status = 'no_data') AS n_no_data,
           count(*) FILTER (WHERE status = 'non_json') AS n_non_json
    FROM checked GROUP BY folder
)
SELECT s.sender_id, s.sender_code,
       count(f.folder) AS n_folders,
       count(f.folder) FILTER (WHERE f.admitted) AS n_admitted,
       coalesce(sum(f.n_bad_encoding), 0) AS n_bad_encoding,
       coalesce(sum(f.n_no_data), 0) AS n_no_data,
       coalesce(sum(f.n_non_json), 0) AS n_non_json
FROM senders s LEFT JOIN folders f ON f.sender_code = s.sender_code
GROUP BY s.sender_id, s.sender_code
