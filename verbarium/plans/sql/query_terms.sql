-- Whitespace-separated terms of each query's first line, in order.
WITH s AS (
    SELECT query_id, regexp_extract_all(regexp_extract(query_text, '^[^\r\n]*'), '\S+') AS ts FROM search_queries
), n AS (SELECT query_id, ts, unnest(generate_series(1, len(ts))) AS i FROM s)
SELECT query_id, CAST(i - 1 AS INTEGER) AS pos, ts[i] AS term FROM n
