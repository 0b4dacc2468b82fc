-- Word count of every non-null review text, repeated rows included.
WITH lines AS (
    SELECT unnest(string_split_regex(regexp_replace(review_text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')) AS line
    FROM reviews WHERE review_text IS NOT NULL
)
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split_regex(line, '[^\p{L}\p{N}_]+')) AS word FROM lines)
GROUP BY word
