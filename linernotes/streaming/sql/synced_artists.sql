-- uses: artist_staging(raw_artists), artist_messages, merged_tracks, merged_track_artists
WITH deciding AS (
    FROM artist_messages
    WHERE outcome <> 'rejected'
    QUALIFY row_number() OVER (PARTITION BY ArtistId ORDER BY changed_at DESC, message_id DESC) = 1
),
artists AS (
    SELECT ArtistId, ArtistName, Followers, Popularity, items
    FROM (FROM artist_staging_of_raw_artists ANTI JOIN deciding USING (ArtistId) UNION ALL BY NAME FROM deciding)
    WHERE outcome = 'stored' AND ArtistId IN (SELECT ArtistId FROM merged_track_artists)
),
genres AS (
    SELECT ArtistId, string_agg(item, '|' ORDER BY item) AS genres
    FROM (SELECT ArtistId, unnest(items) AS item FROM artists)
    WHERE length(item) <= 255
    GROUP BY ArtistId
),
totals AS (
    SELECT TrackId, sum(Followers)::BIGINT AS reach
    FROM merged_tracks track JOIN merged_track_artists USING (TrackId) JOIN artists USING (ArtistId)
    GROUP BY TrackId, TrackName, track.Popularity, Energy, Danceability
),
links AS (
    SELECT ArtistId, count(DISTINCT TrackArtistRelId) AS link_rows, max(reach) AS top_reach
    FROM merged_track_artists JOIN totals USING (TrackId)
    GROUP BY ArtistId
)
SELECT artists.* EXCLUDE (items), coalesce(genres, '') AS genres, link_rows, top_reach
FROM artists JOIN links USING (ArtistId) LEFT JOIN genres USING (ArtistId)
