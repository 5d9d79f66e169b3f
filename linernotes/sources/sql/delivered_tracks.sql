-- uses: delivered_records
SELECT
    file_id, c[1] AS id, c[2] AS name, c[3] AS popularity, c[4] AS duration_ms, c[5] AS explicit, c[6] AS artists,
    c[7] AS id_artists, c[8] AS release_date, c[9] AS danceability, c[10] AS energy, c[11] AS key, c[12] AS loudness,
    c[13] AS mode, c[14] AS speechiness, c[15] AS acousticness, c[16] AS instrumentalness, c[17] AS liveness,
    c[18] AS valence, c[19] AS tempo, c[20] AS time_signature
FROM delivered_records
WHERE dataset = 'tracks'
