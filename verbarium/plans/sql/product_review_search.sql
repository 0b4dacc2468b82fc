-- Ten best products per query by list-mode cosine over the text of all their reviews.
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
), norms AS (
    SELECT asin, sum(weight * weight) AS norm2 FROM w GROUP BY asin
), qsplit AS (
    SELECT query_id, regexp_extract_all(regexp_extract(query_text, '^[^\r\n]*'), '\S+') AS qs FROM search_queries
), qterms AS (
    SELECT query_id, unnest(qs) AS term FROM qsplit
), qtf AS (
    SELECT query_id, term, count(*) AS qtf FROM qterms GROUP BY query_id, term
), qn AS (
    SELECT query_id, count(*) AS qn FROM qterms GROUP BY query_id
), dots AS (
    SELECT q.query_id, w.asin, sum(w.weight * q.qtf) AS dot FROM w JOIN qtf q USING (term) GROUP BY q.query_id, w.asin
), scores AS (
    SELECT s.query_id, p.asin,
           CASE WHEN coalesce(qn.qn, 0) = 0 OR coalesce(nm.norm2, 0) = 0 THEN 0.0
                ELSE coalesce(dots.dot, 0) / (sqrt(qn.qn) * sqrt(nm.norm2)) END AS score
    FROM search_queries s CROSS JOIN products p
    LEFT JOIN qn ON qn.query_id = s.query_id
    LEFT JOIN norms nm ON nm.asin = p.asin
    LEFT JOIN dots ON dots.query_id = s.query_id AND dots.asin = p.asin
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, asin, score FROM (
    SELECT query_id, asin, round(score, 6) AS score,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, asin) AS rank
    FROM scores) WHERE rank <= 10
