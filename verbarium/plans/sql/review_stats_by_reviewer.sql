-- Every reviewer's reviews, distinct products, mean rating and first and last review time.
SELECT reviewer_id, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(DISTINCT asin) AS BIGINT) AS n_products,
       avg(overall) AS avg_rating, min(unix_review_time) AS first_review_time, max(unix_review_time) AS last_review_time
FROM reviews GROUP BY reviewer_id
