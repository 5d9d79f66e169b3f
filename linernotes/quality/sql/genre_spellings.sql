-- uses: genre_tags
SELECT
    genre,
    artists,
    first_value(bare) OVER spellings AS preferred,
    first_value(if(bare = genre, artists, 0)) OVER spellings AS preferred_artists
FROM (SELECT GenreName AS genre, trim(GenreName, '[]''", ') AS bare, count(*) AS artists FROM genre_tags GROUP BY ALL)
WHERE regexp_matches(genre, '[\pL\pM\pN]')
WINDOW spellings AS (
    PARTITION BY regexp_replace(lower(genre), '[^\pL\pM\pN]', '', 'g') ORDER BY bare <> genre, artists DESC, genre
)
QUALIFY genre <> preferred
