-- uses: credits, latest_tracks
WITH years AS (
    SELECT
        ArtistId,
        ReleaseYear::INTEGER AS year,
        year - dense_rank() OVER (PARTITION BY ArtistId ORDER BY year) AS spell
    FROM credits JOIN latest_tracks USING (TrackId)
)
SELECT
    ArtistId AS artist_id,
    min(year) AS first_year,
    max(year) AS last_year,
    count(*) AS tracks,
    min(year) - lag(max(year)) OVER (PARTITION BY ArtistId ORDER BY spell) - 1 AS pause_years
FROM years
GROUP BY ArtistId, spell
