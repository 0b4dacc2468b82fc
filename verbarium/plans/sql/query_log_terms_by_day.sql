WITH terms AS (
    SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(regexp_extract_all(regexp_extract(query_text, '^[^\r\n]*'), '\S+')) AS term FROM search_queries
)
SELECT day, term, count(*) AS n FROM terms GROUP BY day, term
