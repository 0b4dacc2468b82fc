-- Best line of every news file for the first query.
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
), nlines AS (
    SELECT doc_id, CAST(len(ls) AS BIGINT) AS n_lines FROM docs
), ltf AS (
    SELECT doc_id, line_no, term, CAST(count(*) AS BIGINT) AS tf FROM tokens GROUP BY doc_id, line_no, term
), lidf AS (
    SELECT doc_id, term, n_lines, CAST(count(*) AS BIGINT) AS df, log10(n_lines / count(*)) AS idf
    FROM ltf JOIN nlines USING (doc_id) GROUP BY doc_id, term, n_lines
), lw AS (
    SELECT doc_id, line_no, term, (1 + log10(tf)) * idf AS weight FROM ltf JOIN lidf USING (doc_id, term)
), lnorm AS (
    SELECT doc_id, line_no, sum(weight * weight) AS norm2 FROM lw GROUP BY doc_id, line_no
), firstq AS (SELECT min(query_id) AS query_id FROM search_queries), allpairs AS (SELECT firstq.query_id, d.doc_id FROM firstq CROSS JOIN (SELECT file_name AS doc_id FROM news_files) d), ldots AS (
    SELECT p.query_id, lw.doc_id, lw.line_no, sum(lw.weight * q.qtf) AS dot
    FROM allpairs p JOIN qtf q ON q.query_id = p.query_id JOIN lw ON lw.doc_id = p.doc_id AND lw.term = q.term
    GROUP BY p.query_id, lw.doc_id, lw.line_no
), lscores AS (
    SELECT p.query_id, l.doc_id, l.line_no, l.line,
           CASE WHEN coalesce(qn.qn, 0) = 0 OR coalesce(ln.norm2, 0) = 0 THEN 0.0
                ELSE coalesce(ld.dot, 0) / (sqrt(qn.qn) * sqrt(ln.norm2)) END AS score
    FROM allpairs p JOIN line_toks l ON l.doc_id = p.doc_id
    LEFT JOIN qn ON qn.query_id = p.query_id
    LEFT JOIN lnorm ln ON ln.doc_id = l.doc_id AND ln.line_no = l.line_no
    LEFT JOIN ldots ld ON ld.query_id = p.query_id AND ld.doc_id = l.doc_id AND ld.line_no = l.line_no
), best AS (
    SELECT query_id, doc_id, line_no, line, line_score FROM (
        SELECT query_id, doc_id, line_no, line, round(score, 6) AS line_score,
               row_number() OVER (PARTITION BY query_id, doc_id ORDER BY round(score, 6) DESC, line_no) AS r
        FROM lscores) WHERE r = 1
)
SELECT doc_id, line_no, line, line_score FROM best
