-- uses: latest_tracks, followed_tracks
WITH tracks AS (
    SELECT *, ReleaseYear // 10 * 10 AS period, TrackId IN (SELECT TrackId FROM followed_tracks) AS is_followed
    FROM latest_tracks
)
SELECT
    coalesce(period::VARCHAR, 'all') AS decade,
    coalesce(t.Danceability, 'all') AS danceability,
    coalesce(t.Explicit::VARCHAR, 'all') AS explicit,
    count(*) AS tracks,
    count(*) FILTER (is_followed) AS followed,
    avg(Popularity) AS mean_popularity
FROM tracks t
GROUP BY CUBE (period, t.Danceability, t.Explicit)
HAVING count(*) > 0
