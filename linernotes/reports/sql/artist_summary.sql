-- uses: latest_artists, latest_tracks, credits, genre_tags
WITH casts AS (SELECT *, count(*) OVER (PARTITION BY TrackId) AS cast_size FROM credits),
tags AS (SELECT ArtistId, count(*) AS genre_count FROM genre_tags GROUP BY ArtistId)
SELECT
    ArtistId AS artist_id,
    ArtistName AS artist_name,
    Followers AS followers,
    coalesce(genre_count, 0) AS genres,
    count(TrackId) AS tracks,
    count(*) FILTER (cast_size = 1) AS solo_tracks,
    min(ReleaseYear)::INTEGER AS first_year,
    max(ReleaseYear)::INTEGER AS last_year,
    avg(track.Popularity) AS mean_popularity,
    avg(Energy) AS mean_energy
FROM latest_artists
LEFT JOIN tags USING (ArtistId)
LEFT JOIN casts USING (ArtistId)
LEFT JOIN latest_tracks track USING (TrackId)
GROUP BY ALL
