-- uses: stored_tracks, stored_track_artists, stored_artists, stored_artist_genres
WITH links AS (SELECT ReleaseYear AS year, ArtistId FROM stored_tracks JOIN stored_track_artists USING (TrackId))
SELECT
    ReleaseYear,
    count(*) AS track_rows,
    (SELECT count(*) FROM links WHERE year = ReleaseYear) AS link_rows,
    (SELECT coalesce(sum(Followers), 0) FROM links JOIN stored_artists USING (ArtistId) WHERE year = ReleaseYear)
        ::BIGINT AS followers,
    (SELECT count(*) FROM links JOIN stored_artist_genres USING (ArtistId) WHERE year = ReleaseYear) AS genre_rows
FROM stored_tracks
GROUP BY ReleaseYear
