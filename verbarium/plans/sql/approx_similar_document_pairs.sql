-- Every pair of news files with cosine similarity of at least 0.8, by brute force.
WITH stop AS (
    SELECT DISTINCT regexp_replace(line, '\r\z', '') AS term FROM stop_terms WHERE list_name = 'default'
), docs AS (
    SELECT file_name AS doc_id,
           string_split_regex(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS ls
    FROM news_files
), lines AS (
    SELECT doc_id, ls, unnest(generate_series(1, len(ls))) AS i FROM docs
), line_toks AS (
    SELECT doc_id, CAST(i - 1 AS INTEGER) AS line_no, ls[i] AS line,
           regexp_extract_all(replace(lower(ls[i]), '''', ''), '[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+|[,:][0-9][\p{L}\p{N}_]*)*') AS ts
    FROM lines
), raw AS (
    SELECT doc_id, line_no, ts, unnest(generate_series(1, len(ts))) AS k FROM line_toks
), tokens AS (
    SELECT doc_id, line_no, k, ts[k] AS term FROM raw
    WHERE length(ts[k]) >= 2 AND ts[k] NOT IN (SELECT term FROM stop)
), tf AS (
    SELECT doc_id, term, CAST(count(*) AS BIGINT) AS tf FROM tokens GROUP BY doc_id, term
), dfreq AS (
    SELECT term, CAST(count(*) AS BIGINT) AS df FROM tf GROUP BY term
), idf AS (
    SELECT term, df, log10((SELECT count(*) FROM news_files) / df) AS idf FROM dfreq
), weights AS (
    SELECT tf.doc_id, tf.term, tf.tf, idf.idf, (1 + log10(tf.tf)) * idf.idf AS weight
    FROM tf JOIN idf USING (term)
), norms AS (
    SELECT doc_id, sum(weight * weight) AS norm2 FROM weights GROUP BY doc_id
), qsplit AS (
    SELECT query_id, regexp_extract_all(regexp_extract(query_text, '^[^\r\n]*'), '\S+') AS qs FROM search_queries
), qterms AS (
    SELECT query_id, qs[i] AS term, i - 1 AS pos FROM (SELECT query_id, qs, unnest(generate_series(1, len(qs))) AS i FROM qsplit)
), qtf AS (
    SELECT query_id, term, count(*) AS qtf FROM qterms GROUP BY query_id, term
), qn AS (
    SELECT query_id, count(*) AS qn FROM qterms GROUP BY query_id
)
, unit AS (
    SELECT w.doc_id, w.term, CASE WHEN n.norm2 = 0 THEN 0.0 ELSE w.weight / sqrt(n.norm2) END AS weight
    FROM weights w JOIN norms n USING (doc_id) WHERE w.weight <> 0
), sims AS (
    SELECT a.doc_id AS doc_id, b.doc_id AS other_doc_id, round(sum(a.weight * b.weight), 6) AS similarity
    FROM unit a JOIN unit b ON a.term = b.term AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id
)
SELECT doc_id AS doc_a, other_doc_id AS doc_b, similarity FROM sims
WHERE doc_id < other_doc_id AND similarity >= 0.8
