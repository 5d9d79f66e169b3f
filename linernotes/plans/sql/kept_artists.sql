-- uses: artist_staging(raw_artists), credited_ids
SELECT *, raw.record_no FROM artist_staging_of_raw_artists WHERE ArtistId IN (FROM credited_ids)
