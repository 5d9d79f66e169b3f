-- uses: stored_tracks, stored_track_artists, stored_artists, stored_artist_genres
-- uses: track_followers, followed_tracks, annual_energising_track
SELECT relation, count(id) AS row_count, count(DISTINCT id) AS distinct_keys, coalesce(sum(value), 0)::BIGINT AS total
FROM unnest([
    'Tracks', 'TrackArtists', 'Artists', 'ArtistGenres', 'vw_TakeTrack', 'vw_FollowedTrack', 'vw_AnnualEnergisingTrack'
]) AS relations(relation)
LEFT JOIN (
    SELECT 'Tracks' AS relation, TrackId AS id, Popularity AS value FROM stored_tracks
    UNION ALL SELECT 'TrackArtists', TrackId, TrackArtistRelId FROM stored_track_artists
    UNION ALL SELECT 'Artists', ArtistId, Followers FROM stored_artists
    UNION ALL SELECT 'ArtistGenres', ArtistId, ArtistGenreRelId FROM stored_artist_genres
    UNION ALL SELECT 'vw_TakeTrack', TrackId, Followers FROM track_followers
    UNION ALL SELECT 'vw_FollowedTrack', TrackId, Popularity FROM followed_tracks
    UNION ALL SELECT 'vw_AnnualEnergisingTrack', ReleaseYear::VARCHAR, ReleaseYear FROM annual_energising_track
) USING (relation)
GROUP BY relation
