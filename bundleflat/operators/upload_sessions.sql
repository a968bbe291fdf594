-- Each sender's upload requests split into sessions by quiet periods over 30 minutes.
WITH r AS (SELECT DISTINCT request_id, requested_at, sender_id, folder_name, file_name FROM upload_requests),
g AS (
    SELECT *,
           CASE WHEN lag(requested_at) OVER w IS NULL
                  OR requested_at - lag(requested_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
    FROM r
    WINDOW w AS (PARTITION BY sender_id ORDER BY requested_at, request_id)
),
n AS (
    SELECT *, sum(opens) OVER (PARTITION BY sender_id ORDER BY requested_at, request_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM g
)
SELECT sender_id,
       min(requested_at) AS session_start,
       max(requested_at) AS session_end,
       count(*) AS n_requests,
       count(*) FILTER (WHERE folder_name IS NULL OR file_name IS NULL OR contains(folder_name, '//')) AS n_rejected
FROM n
GROUP BY sender_id, session
