WITH filled AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name
    FROM landing_lines
    WHERE file_path LIKE '%.csv' AND regexp_matches(line_text, '[^\x00-\x20]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path)
)
SELECT file_path, file_name, line_no,
       [nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts,
       [CASE WHEN regexp_full_match(cell, ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *')
             THEN TRY_CAST(cell AS DOUBLE) END FOR cell IN texts] AS doubles,
       [CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *')
             THEN TRY_CAST(cell AS INTEGER) END FOR cell IN texts] AS ints
FROM filled
