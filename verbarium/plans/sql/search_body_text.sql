-- Ten best news files per query by unit body TF-IDF and a one-hot query.
WITH stop AS (
    SELECT DISTINCT regexp_replace(regexp_replace(line, '\r\z', ''), '[^\p{L}\p{N}_\s]', '', 'g') AS term
    FROM stop_terms WHERE list_name = 'default'
), s AS (
    SELECT file_name AS doc_id, content,
           string_split_regex(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS ls
    FROM news_files
), bodies AS (
    SELECT doc_id,
           CASE WHEN content = '' OR len(ls) <= 2 THEN ''
                ELSE regexp_replace(
                    substr(array_to_string(list_transform(ls[2:len(ls) - 1], lambda x: lower(x) || chr(10)), ' '), 10),
                    '[^\p{L}\p{N}_\s|]', '', 'g')
           END AS body
    FROM s
), toks AS (
    SELECT doc_id, unnest(regexp_extract_all(body, '[\p{L}\p{N}_]+')) AS term FROM bodies
), tf AS (
    SELECT doc_id, term, CAST(count(*) AS BIGINT) AS tf FROM toks WHERE term NOT IN (SELECT term FROM stop) GROUP BY doc_id, term
), dfreq AS (
    SELECT term, count(*) AS df FROM tf GROUP BY term
), w AS (
    SELECT doc_id, term, tf, (1 + log10(tf)) * log10((SELECT count(*) FROM news_files) / df) AS w FROM tf JOIN dfreq USING (term)
), unitw AS (
    SELECT doc_id, term, tf, CASE WHEN sum(w * w) OVER (PARTITION BY doc_id) = 0 THEN 0.0
                                  ELSE w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) END AS weight
    FROM w
), qsplit AS (
    SELECT query_id, regexp_extract_all(regexp_extract(query_text, '^[^\r\n]*'), '\S+') AS qs FROM search_queries
), qv AS (
    SELECT DISTINCT query_id, term FROM (SELECT query_id, unnest(qs) AS term FROM qsplit) WHERE term IN (SELECT term FROM dfreq)
), qn AS (
    SELECT query_id, count(*) AS qn FROM qv GROUP BY query_id
), dots AS (
    SELECT qv.query_id, u.doc_id, sum(u.weight) AS dot FROM unitw u JOIN qv USING (term) GROUP BY qv.query_id, u.doc_id
), scores AS (
    SELECT s.query_id, d.doc_id,
           CASE WHEN coalesce(qn.qn, 0) = 0 THEN 0.0 ELSE coalesce(dots.dot, 0) / sqrt(qn.qn) END AS score
    FROM search_queries s CROSS JOIN (SELECT file_name AS doc_id FROM news_files) d
    LEFT JOIN qn ON qn.query_id = s.query_id
    LEFT JOIN dots ON dots.query_id = s.query_id AND dots.doc_id = d.doc_id
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
    SELECT query_id, doc_id, round(score, 6) AS score,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id) AS rank
    FROM scores) WHERE rank <= 10
