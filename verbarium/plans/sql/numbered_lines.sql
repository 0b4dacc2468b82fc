-- Physical lines of every news file, numbered from 0.
WITH s AS (
    SELECT file_name AS doc_id,
           string_split_regex(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS ls
    FROM news_files
), n AS (SELECT doc_id, ls, unnest(generate_series(1, len(ls))) AS i FROM s)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS line_no, ls[i] AS line FROM n
