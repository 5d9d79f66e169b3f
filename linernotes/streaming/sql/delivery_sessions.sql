-- uses: message_credits
WITH paused AS (
    SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER (PARTITION BY ArtistId ORDER BY changed_at)) AS pause
    FROM message_credits
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY ArtistId ORDER BY changed_at) AS burst FROM paused
)
SELECT
    ArtistId AS artist_id,
    min(changed_at) AS first_at,
    max(changed_at) AS last_at,
    count(*) AS messages,
    count(DISTINCT TrackId) AS tracks
FROM numbered
GROUP BY ArtistId, burst
