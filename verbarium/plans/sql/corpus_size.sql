-- Documents and physical lines of the news corpus.
SELECT CAST(count(*) AS BIGINT) AS n_documents,
       CAST(sum(len(string_split_regex(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n'))) AS BIGINT) AS n_lines
FROM news_files
