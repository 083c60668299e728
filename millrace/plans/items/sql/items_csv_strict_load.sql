WITH split AS (
    SELECT
        file_name,
        line_no,
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS well_quoted,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS f
    FROM item_csv_lines
    WHERE trim(line_text, ' ') <> ''
      AND line_text NOT LIKE '#%'
      AND line_text <> 'id,price,name,description,brand_id,tax_status_id'
), typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN try_cast(f[1] AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN try_cast(f[2] AS DECIMAL(10, 2)) END AS price,
        CASE WHEN regexp_full_match(f[5], ' *[+-]?[0-9]+ *') THEN try_cast(f[5] AS BIGINT) END AS brand_id,
        CASE WHEN regexp_full_match(f[6], ' *[+-]?[0-9]+ *') THEN try_cast(f[6] AS BIGINT) END AS tax_status_id
    FROM split
), judged AS (
    SELECT
        *,
        CASE
            WHEN NOT well_quoted THEN 'bad_quoting'
            WHEN len(f) <> 6 THEN 'bad_field_count'
            WHEN (id IS NULL AND f[1] IS NOT NULL) OR (price IS NULL AND f[2] IS NOT NULL)
              OR (brand_id IS NULL AND f[5] IS NOT NULL) OR (tax_status_id IS NULL AND f[6] IS NOT NULL)
                THEN 'bad_number'
            ELSE 'loaded'
        END AS status
    FROM typed
)
SELECT file_name, line_no, status, id, price, f[3] AS name, f[4] AS description, brand_id, tax_status_id
FROM judged
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT file_name, line_no, status
FROM judged
WHERE status <> 'loaded'
