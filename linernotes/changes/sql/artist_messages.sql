-- uses: artist_staging(artist_feed)
SELECT DISTINCT ON (raw.message_id)
    * EXCLUDE (raw, faults) REPLACE (if(raw.is_deleted, 'delete', outcome) AS outcome), raw.message_id, raw.changed_at
FROM artist_staging_of_artist_feed
