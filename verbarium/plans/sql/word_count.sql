-- Word count of every news file: lines first, then pieces at non-word runs, empty pieces kept.
WITH lines AS (
    SELECT unnest(string_split_regex(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')) AS line
    FROM news_files
)
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split_regex(line, '[^\p{L}\p{N}_]+')) AS word FROM lines)
GROUP BY word
