WITH split AS (
    SELECT list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS f
    FROM item_csv_lines
    WHERE trim(line_text, ' ') <> ''
      AND line_text NOT LIKE '#%'
      AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
)
SELECT
    CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN try_cast(f[1] AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN try_cast(f[2] AS DECIMAL(10, 2)) END AS price,
    f[3] AS name,
    f[4] AS description,
    CASE WHEN regexp_full_match(f[5], ' *[+-]?[0-9]+ *') THEN try_cast(f[5] AS BIGINT) END AS brand_id,
    CASE WHEN regexp_full_match(f[6], ' *[+-]?[0-9]+ *') THEN try_cast(f[6] AS BIGINT) END AS tax_status_id
FROM split
