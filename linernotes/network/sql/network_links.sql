-- uses: credits, latest_tracks
SELECT
    a.ArtistId AS artist_id,
    b.ArtistId AS partner_id,
    count(*) AS shared_tracks,
    min(ReleaseYear)::INTEGER AS first_year,
    max(ReleaseYear)::INTEGER AS last_year
FROM credits a JOIN credits b USING (TrackId) JOIN latest_tracks USING (TrackId)
WHERE a.ArtistId <> b.ArtistId
GROUP BY ALL
