-- uses: stored_artist_genres
SELECT DISTINCT ArtistId, GenreName FROM stored_artist_genres
