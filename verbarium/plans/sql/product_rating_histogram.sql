-- Reviews of every product per star rating, other ratings and null ratings.
SELECT asin,
       CAST(count(*) FILTER (WHERE overall = 1.0) AS BIGINT) AS n_1,
       CAST(count(*) FILTER (WHERE overall = 2.0) AS BIGINT) AS n_2,
       CAST(count(*) FILTER (WHERE overall = 3.0) AS BIGINT) AS n_3,
       CAST(count(*) FILTER (WHERE overall = 4.0) AS BIGINT) AS n_4,
       CAST(count(*) FILTER (WHERE overall = 5.0) AS BIGINT) AS n_5,
       CAST(count(*) FILTER (WHERE overall IS NOT NULL AND overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS BIGINT) AS n_other,
       CAST(count(*) FILTER (WHERE overall IS NULL) AS BIGINT) AS n_null
FROM reviews WHERE asin IS NOT NULL GROUP BY asin
