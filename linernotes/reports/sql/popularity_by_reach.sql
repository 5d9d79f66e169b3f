-- uses: track_followers
SELECT
    decile,
    Danceability AS danceability,
    count(*) AS track_rows,
    min(Followers) AS min_followers,
    max(Followers) AS max_followers,
    avg(Popularity) AS mean_popularity,
    median(Popularity::DOUBLE) AS median_popularity
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY Followers) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM track_followers
)
GROUP BY ALL
