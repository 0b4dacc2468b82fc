-- Ten highest TF-IDF terms of every product, its reviews' texts being one document.
WITH stop AS (
    SELECT DISTINCT regexp_replace(line, '\r\z', '') AS term FROM stop_terms WHERE list_name = 'default'
), products AS (
    SELECT DISTINCT asin FROM reviews WHERE asin IS NOT NULL
), texts AS (
    SELECT asin, string_split_regex(regexp_replace(review_text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS ls
    FROM reviews WHERE asin IS NOT NULL AND review_text IS NOT NULL
), lines AS (
    SELECT asin, unnest(ls) AS line FROM texts
), toks AS (
    SELECT asin, unnest(regexp_extract_all(replace(lower(line), '''', ''), '[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+|[,:][0-9][\p{L}\p{N}_]*)*')) AS term FROM lines
), tf AS (
    SELECT asin, term, CAST(count(*) AS BIGINT) AS tf FROM toks
    WHERE length(term) >= 2 AND term NOT IN (SELECT term FROM stop) GROUP BY asin, term
), dfreq AS (
    SELECT term, count(*) AS df FROM tf GROUP BY term
), w AS (
    SELECT asin, term, tf, (1 + log10(tf)) * log10((SELECT count(*) FROM products) / df) AS weight
    FROM tf JOIN dfreq USING (term)
)
SELECT asin, CAST(rank AS INTEGER) AS rank, term, tf, weight FROM (
    SELECT asin, term, tf, weight, row_number() OVER (PARTITION BY asin ORDER BY weight DESC, term) AS rank
    FROM w WHERE weight > 0) WHERE rank <= 10
