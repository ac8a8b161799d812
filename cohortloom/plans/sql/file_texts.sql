SELECT
    url, content,
    if(try(decode(content)) IS NULL, 'ISO-8859-1', 'UTF-8') AS encoding,
    coalesce(starts_with(try(decode(content)), chr(65279)), false) AS had_bom,
    CASE
        WHEN encoding = 'UTF-8' THEN substr(try(decode(content)), if(had_bom, 2, 1))
        ELSE array_to_string(
            list_transform(regexp_extract_all(hex(content), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), ''
        )
    END AS text
FROM export_files
WHERE content IS NOT NULL
