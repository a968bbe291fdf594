-- The upload request log without the copies that at-least-once delivery adds.
SELECT DISTINCT request_id, requested_at, sender_id, folder_name, file_name FROM upload_requests
