-- uses: genre_tags, latest_artists, track_genres
WITH audience AS (
    SELECT GenreName AS genre, count(*) AS artists, sum(Followers)::BIGINT AS followers
    FROM genre_tags JOIN latest_artists USING (ArtistId)
    GROUP BY GenreName
)
SELECT
    genre,
    artists,
    followers,
    count(TrackId) AS tracks,
    avg(Popularity) AS mean_popularity,
    avg(Energy) AS mean_energy,
    avg(Tempo) AS mean_tempo,
    avg((Danceability = 'High')::INTEGER) AS high_dance_share
FROM audience LEFT JOIN track_genres USING (genre)
GROUP BY ALL
