-- uses: file_shapes
SELECT
    url, status,
    if(status = 'ok', len(header)::INTEGER, NULL) AS n_columns,
    if(status = 'ok', n_records, NULL) AS n_records,
    if(status = 'ok', short_records, NULL) AS short_records,
    if(status = 'ok', missing_columns, NULL) AS missing_columns
FROM file_shapes
