-- uses: csv_reading(track_files), csv_reading(artist_files)
WITH files AS (
    SELECT 'tracks' AS dataset, *, [
        'id', 'name', 'popularity', 'duration_ms', 'explicit', 'artists', 'id_artists', 'release_date', 'danceability',
        'energy', 'key', 'loudness', 'mode', 'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence',
        'tempo', 'time_signature'
    ] AS fields
    FROM csv_reading_of_track_files
    UNION ALL
    SELECT 'artists', *, ['id', 'followers', 'genres', 'name', 'popularity'] FROM csv_reading_of_artist_files
)
SELECT
    *,
    CASE
        WHEN coalesce(csv_text, '') = '' THEN 'empty'
        WHEN lines IS NULL THEN 'bad_quoting'
        WHEN list_sort([name FOR name IN lines[1] IF name IN fields]) <> list_sort(fields) THEN 'bad_header'
        WHEN list_unique([len(line) FOR line IN lines]) > 1 THEN 'ragged'
        ELSE 'ok'
    END AS status
FROM files
