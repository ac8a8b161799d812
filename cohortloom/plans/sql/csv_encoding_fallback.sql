-- uses: file_texts
SELECT url, encoding, had_bom, octet_length(content) AS n_bytes, length(text) AS n_chars, sha256(text) AS text_sha256
FROM file_texts
