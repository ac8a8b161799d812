-- uses: typed_lines
WITH readings AS (
    SELECT
        upload_seq, row_seq, raw.brand_id,
        CASE
            WHEN typed.day IS NOT NULL THEN {'format': 'iso', 'day': typed.day}
            WHEN regexp_full_match(raw.day, ' *\d\d?/\d\d?/\d{4} *')
                THEN {'format': 'M/d/yyyy', 'day': try_strptime(trim(raw.day), '%m/%d/%Y')}
            WHEN regexp_full_match(raw.day, ' *\d\d?\.\d\d?\.\d{4} *')
                THEN {'format': 'd.M.yyyy', 'day': try_strptime(trim(raw.day), '%d.%m.%Y')}
        END AS reading,
        year(reading['day']) BETWEEN 1678 AND 2261 AS fits
    FROM export_lines raw JOIN typed_lines typed USING (upload_seq, row_seq)
),
formats AS (
    SELECT brand_id, upload_seq, arg_min(reading.format, row_seq) AS day_format FROM readings WHERE fits GROUP BY ALL
)
SELECT upload_seq, row_seq, brand_id, day_format, if(fits AND reading.format = day_format, reading.day, NULL) AS day
FROM readings LEFT JOIN formats USING (brand_id, upload_seq)
