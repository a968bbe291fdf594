-- Bodies held by two or more current .json keys, grouped by exact bytes.
WITH cur AS (
    SELECT * FROM delivered_objects
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, object_id DESC) = 1
)
SELECT list_sort(list(DISTINCT object_key)) AS keys,
       count(DISTINCT object_key) AS n_keys,
       any_value(octet_length(content)) AS size_bytes,
       min(uploaded_at) AS first_uploaded_at
FROM cur
WHERE suffix(object_key, '.json') AND octet_length(content) > 0
GROUP BY content
HAVING count(DISTINCT object_key) >= 2
