-- Review count and mean rating of every non-null product id.
SELECT asin, CAST(count(*) AS BIGINT) AS n_reviews, avg(overall) AS avg_rating
FROM reviews WHERE asin IS NOT NULL GROUP BY asin
