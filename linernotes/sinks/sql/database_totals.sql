-- uses: stored_tracks, stored_track_artists, stored_artists, stored_artist_genres
SELECT
    relation,
    count(text) AS row_count,
    coalesce(sum(value), 0)::BIGINT AS total,
    coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM unnest(['Tracks', 'TrackArtists', 'Artists', 'ArtistGenres']) AS relations(relation)
LEFT JOIN (
    SELECT 'Tracks' AS relation, Popularity AS value, TrackId || TrackName || Danceability AS text FROM stored_tracks
    UNION ALL SELECT 'TrackArtists', TrackArtistRelId, TrackId || ArtistId FROM stored_track_artists
    UNION ALL SELECT 'Artists', Followers, ArtistId || ArtistName FROM stored_artists
    UNION ALL SELECT 'ArtistGenres', ArtistGenreRelId, ArtistId || GenreName FROM stored_artist_genres
) USING (relation)
GROUP BY relation
