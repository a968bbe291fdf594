-- Distinct upload requests and rejected ones per sender and UTC clock hour; copies count once.
SELECT date_trunc('hour', timezone('UTC', requested_at)) AS window_start,
       sender_id,
       count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (
           WHERE folder_name IS NULL OR file_name IS NULL OR contains(folder_name, '//')
       ) AS n_rejected
FROM upload_requests
GROUP BY 1, 2
