-- For each document, the group of texts that equal it but for white space, and which of them stays. DuckDB.
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS original_length,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER precedence AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER precedence = 1 AS kept,
       sha256(content) AS text_sha256
FROM squeezed
WINDOW precedence AS (PARTITION BY content ORDER BY original_length DESC, doc_id)
