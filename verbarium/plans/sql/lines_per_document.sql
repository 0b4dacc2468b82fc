-- Line count of every news file.
SELECT file_name AS doc_id,
       CAST(len(string_split_regex(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')) AS BIGINT) AS n_lines
FROM news_files
