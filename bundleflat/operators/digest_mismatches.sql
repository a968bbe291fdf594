-- Object versions whose recorded size or etag does not match the body.
SELECT object_id, object_key,
       size_bytes = octet_length(content) AS size_ok,
       etag IS NOT DISTINCT FROM ('"' || md5(content) || '"') AS etag_ok,
       '"' || md5(content) || '"' AS expected_etag
FROM delivered_objects
WHERE NOT (size_bytes = octet_length(content) AND etag IS NOT DISTINCT FROM ('"' || md5(content) || '"'))
