-- uses: latest_artists
WITH names AS (
    SELECT
        lower(regexp_replace(ArtistName, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g')) AS name,
        count(*) AS n
    FROM latest_artists
    GROUP BY name
    HAVING name <> ''
),
shortened AS (
    SELECT name, i, substr(name, 1, i - 1) || substr(name, i + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS i FROM names)
),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b FROM shortened a JOIN shortened b USING (i, rest) WHERE a.name < b.name
    UNION SELECT least(name, rest), greatest(name, rest) FROM shortened WHERE rest IN (SELECT name FROM names)
    UNION SELECT name, name FROM names WHERE n > 1
)
SELECT name_a, name_b, (name_a <> name_b)::INTEGER AS distance, a.n AS artists_a, b.n AS artists_b
FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b
