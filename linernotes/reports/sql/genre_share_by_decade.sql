-- uses: track_genres
WITH votes AS (
    SELECT
        (ReleaseYear // 10 * 10)::INTEGER AS decade,
        genre,
        1 / count(*) OVER (PARTITION BY TrackId) / count(DISTINCT TrackId) OVER (PARTITION BY decade) AS vote
    FROM track_genres
)
SELECT
    decade,
    genre,
    count(*) AS tracks,
    sum(vote) AS share,
    (rank() OVER (PARTITION BY decade ORDER BY count(*) DESC))::INTEGER AS place
FROM votes
GROUP BY decade, genre
