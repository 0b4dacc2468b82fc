-- Reviews, helpful votes, total votes and helpful share of every non-null product id.
SELECT asin, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(sum(coalesce(helpful[1], 0)) AS BIGINT) AS helpful_votes,
       CAST(sum(coalesce(helpful[2], 0)) AS BIGINT) AS total_votes,
       CASE WHEN sum(coalesce(helpful[2], 0)) = 0 THEN NULL
            ELSE sum(coalesce(helpful[1], 0)) / sum(coalesce(helpful[2], 0)) END AS helpful_share
FROM reviews WHERE asin IS NOT NULL GROUP BY asin
