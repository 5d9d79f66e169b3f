-- uses: kept_tracks
SELECT DISTINCT unnest(items) AS ArtistId FROM kept_tracks
