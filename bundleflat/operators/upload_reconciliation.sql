-- Keys requested by accepted uploads against keys stored, with the state of each key.
WITH r AS (SELECT DISTINCT request_id, requested_at, folder_name, file_name FROM upload_requests),
f AS (
    SELECT *, CASE WHEN starts_with(folder_name, '/') THEN substr(folder_name, 2) ELSE folder_name END AS folder
    FROM r WHERE folder_name IS NOT NULL AND file_name IS NOT NULL AND NOT contains(folder_name, '//')
),
requested AS (
    SELECT folder || CASE WHEN suffix(folder, '/') THEN '' ELSE '/' END
               || CASE WHEN starts_with(file_name, '/') THEN replace(file_name, '/', '') ELSE file_name END AS key,
           count(*) AS n_requests, min(requested_at) AS first_requested_at
    FROM f GROUP BY 1
),
stored AS (
    SELECT object_key AS key, count(*) AS n_versions FROM delivered_objects
    WHERE NOT suffix(object_key, '/') GROUP BY object_key
)
SELECT coalesce(q.key, s.key) AS key,
       coalesce(q.n_requests, 0) AS n_requests,
       coalesce(s.n_versions, 0) AS n_versions,
       CASE WHEN q.key IS NOT NULL AND s.key IS NOT NULL THEN 'both'
            WHEN q.key IS NOT NULL THEN 'requested_only' ELSE 'stored_only' END AS state,
       q.first_requested_at
FROM requested q FULL OUTER JOIN stored s ON q.key = s.key
