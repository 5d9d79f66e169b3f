-- uses: stored_tracks, stored_artists
WITH stored AS (
    SELECT 'Tracks' AS relation, TrackId AS entity_id, to_json(t) AS content FROM stored_tracks t
    UNION ALL
    SELECT 'Artists', ArtistId, to_json(a) FROM stored_artists a
),
repeated AS (
    SELECT relation, entity_id, count(*) AS row_count, list(DISTINCT content) AS contents
    FROM stored
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT
    relation,
    entity_id,
    row_count,
    len(contents) AS versions,
    coalesce(array_to_string([
        name FOR name IN json_keys(contents[1]) IF list_unique([json_extract(c, name)::VARCHAR FOR c IN contents]) > 1
    ], ','), '') AS differing_columns
FROM repeated
