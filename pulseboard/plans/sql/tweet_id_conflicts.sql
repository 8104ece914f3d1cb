WITH v AS (
    SELECT tweet_id, author_id, inbound, created_at, text, response_tweet_id, in_response_to_tweet_id, count(*) AS n
    FROM tweet_rows GROUP BY ALL
)
SELECT tweet_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions FROM v GROUP BY tweet_id HAVING sum(n) >= 2
