-- uses: file_texts
-- Each token is one field with the comma or line break that ends it. The header is record -1.
WITH tokens AS (
    SELECT url, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT url, regexp_extract_all(text || chr(10), '(?:"(?:[^"]|"")*(?:"|$))?[^,\r\n]*(?:[,\r\n]|$)') AS tokens
        FROM file_texts
    )
),
fields AS (
    SELECT
        url, place, token,
        count(*) FILTER (token[-1] <> ',') OVER (
            PARTITION BY url ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line,
        regexp_full_match(token, '"(?:[^"]|"")*') AS is_open,
        regexp_extract(token[:-2], '(?s)^"((?:[^"]|"")*)"(.*)', ['inside', 'behind']) AS quoted,
        if(token[1] = '"', replace(quoted['inside'], '""', '"') || quoted['behind'], token[:-2]) AS value
    FROM tokens
    WHERE token <> ''
)
SELECT
    url,
    row_number() OVER (PARTITION BY url ORDER BY line) - 2 AS row_seq,
    list(value ORDER BY place) AS fields,
    bool_or(is_open) AS is_open
FROM fields
GROUP BY url, line
HAVING NOT bool_and(regexp_full_match(token, '[ \t]*[\r\n]'))
