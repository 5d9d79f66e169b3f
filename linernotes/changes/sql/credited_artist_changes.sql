-- uses: artist_staging(raw_artists), stored_artists, merged_track_artists
WITH storable AS (
    SELECT
        *,
        ArtistId IN (SELECT ArtistId FROM stored_artists) AS is_stored,
        ArtistId IN (SELECT ArtistId FROM merged_track_artists) AS is_needed
    FROM artist_staging_of_raw_artists
    WHERE outcome = 'stored'
)
SELECT
    ArtistId AS artist_id,
    if(is_needed, 'add', 'remove') AS action,
    count(*) AS artist_rows,
    sum(len([item FOR item IN items IF length(item) <= 255]))::BIGINT AS genre_rows
FROM storable
WHERE is_stored <> is_needed
GROUP BY ALL
