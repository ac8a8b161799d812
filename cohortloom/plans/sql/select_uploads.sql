SELECT
    brand_id, upload_seq,
    row_number() OVER (PARTITION BY brand_id ORDER BY upload_seq) AS position,
    attachments[1].url AS url,
    list_contains(uploads.brands, brand_name) AS exact_match
FROM brands names
JOIN uploads
    ON brand_name <> ''
    AND contains(array_to_string(list_filter(uploads.brands, lambda entry: entry IS NOT NULL), ', '), brand_name)
