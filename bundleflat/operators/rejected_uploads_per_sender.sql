-- Per sender: requests, rejects by reason, and accepted requests whose key never arrived.
WITH r AS (SELECT DISTINCT request_id, sender_id, folder_name, file_name FROM upload_requests),
f AS (
    SELECT *, CASE WHEN starts_with(folder_name, '/') THEN substr(folder_name, 2) ELSE folder_name END AS folder
    FROM r
),
a AS (
    SELECT sender_id,
           CASE WHEN folder_name IS NULL OR file_name IS NULL THEN 'missing_field'
                WHEN contains(folder_name, '//') THEN 'invalid_path'
                ELSE 'ok' END AS status,
           folder || CASE WHEN suffix(folder, '/') THEN '' ELSE '/' END
               || CASE WHEN starts_with(file_name, '/') THEN replace(file_name, '/', '') ELSE file_name END AS key
    FROM f
)
SELECT sender_id,
       count(*) AS n_requests,
       count(*) FILTER (WHERE status = 'missing_field') AS n_missing_field,
       count(*) FILTER (WHERE status = 'invalid_path') AS n_invalid_path,
       count(*) FILTER (WHERE status = 'ok' AND NOT EXISTS (
           SELECT 1 FROM delivered_objects o WHERE o.object_key = a.key)) AS n_never_stored
FROM a
GROUP BY sender_id
