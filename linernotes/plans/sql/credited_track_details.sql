-- uses: track_artist_details
SELECT * FROM track_artist_details WHERE ArtistId IS NOT NULL
