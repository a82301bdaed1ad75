WITH files AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
           sum(strlen(line_text) + 1)::BIGINT AS size_bytes
    FROM landing_lines WHERE file_path LIKE '%.csv' GROUP BY file_path
)
SELECT file_path, file_name,
       CASE WHEN file_path LIKE 'loaded/%' THEN 'loaded'
            WHEN file_name IN (SELECT file_name FROM files WHERE file_path LIKE 'loaded/%') THEN 'already_loaded'
            WHEN EXISTS (FROM files o WHERE o.file_name = f.file_name AND o.file_path < f.file_path)
                THEN 'duplicate'
            ELSE 'new' END AS status,
       size_bytes
FROM files f
