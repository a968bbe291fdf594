-- Status and target key of every distinct upload request.
WITH r AS (SELECT DISTINCT request_id, folder_name, file_name FROM upload_requests),
f AS (
    SELECT *, CASE WHEN starts_with(folder_name, '/') THEN substr(folder_name, 2) ELSE folder_name END AS folder
    FROM r
)
SELECT request_id,
       CASE WHEN folder_name IS NULL OR file_name IS NULL THEN 'missing_field'
            WHEN contains(folder_name, '//') THEN 'invalid_path'
            ELSE 'ok' END AS status,
       CASE WHEN folder_name IS NULL OR file_name IS NULL OR contains(folder_name, '//') THEN NULL
            ELSE folder || CASE WHEN suffix(folder, '/') THEN '' ELSE '/' END
                 || CASE WHEN starts_with(file_name, '/') THEN replace(file_name, '/', '') ELSE file_name END
       END AS key
FROM f
