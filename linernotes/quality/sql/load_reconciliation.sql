-- uses: track_staging(raw_tracks), artist_staging(raw_artists), credited_ids
WITH fates AS (
    SELECT 'tracks' AS dataset, outcome, coalesce(raw.id, '') AS id FROM track_staging_of_raw_tracks
    UNION ALL
    SELECT
        'artists',
        CASE
            WHEN ArtistId NOT IN (SELECT unnest(items) FROM track_staging_of_raw_tracks) THEN 'uncredited'
            WHEN ArtistId NOT IN (FROM credited_ids) THEN 'only_dropped_tracks'
            ELSE outcome
        END,
        ArtistId
    FROM artist_staging_of_raw_artists
    UNION ALL SELECT 'tracks', unnest(['unnamed', 'too_short', 'rejected', 'stored']), NULL
    UNION ALL SELECT 'artists', unnest(['uncredited', 'only_dropped_tracks', 'rejected', 'stored']), NULL
)
SELECT dataset, outcome, count(id) AS records, count(DISTINCT id) AS distinct_ids FROM fates GROUP BY ALL
