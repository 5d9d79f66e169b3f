-- uses: kept_tracks, kept_artists, track_items, artist_items
SELECT 'Tracks' AS target, record_no, 0 AS item_no, unnest(faults, recursive := true) FROM kept_tracks
UNION ALL
SELECT 'Artists', record_no, 0, unnest(faults, recursive := true) FROM kept_artists
UNION ALL
SELECT 'TrackArtists', record_no, item_no, 'ArtistId', 'too_long', item FROM track_items WHERE length(item) > 22
UNION ALL
SELECT 'ArtistGenres', record_no, item_no, 'GenreName', 'too_long', item FROM artist_items WHERE length(item) > 255
