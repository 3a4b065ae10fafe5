-- uses: judged_ratings
SELECT *, rated_at::DATE AS rated_on, received_at > rated_at + INTERVAL 24 HOUR AS late
FROM judged_ratings
WHERE feed_no IS NOT NULL AND reason IS NULL
