-- uses: deciding_track_messages, latest_tracks, added_tracks
SELECT
    TrackId AS track_id,
    message_id,
    CASE
        WHEN was IS NULL AND now IS NULL THEN 'absent'
        WHEN was IS NULL THEN 'added'
        WHEN now IS NULL THEN 'removed'
        WHEN was = now THEN 'unchanged'
        ELSE 'changed'
    END AS effect,
    coalesce(array_to_string(
        [name FOR name IN json_keys(was) IF json_extract(was, name) <> json_extract(now, name)], ','
    ), '') AS changed_columns,
    old_popularity,
    new_popularity
FROM deciding_track_messages
LEFT JOIN (SELECT TrackId, Popularity AS old_popularity, to_json(t) AS was FROM latest_tracks t) USING (TrackId)
LEFT JOIN (SELECT TrackId, Popularity AS new_popularity, to_json(t) AS now FROM added_tracks t) USING (TrackId)
