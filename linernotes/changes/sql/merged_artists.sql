-- uses: stored_artists, artist_messages, credited_ids
WITH deciding AS (
    FROM artist_messages
    WHERE outcome <> 'rejected' AND ArtistId IN (FROM credited_ids)
    QUALIFY row_number() OVER (PARTITION BY ArtistId ORDER BY changed_at DESC, message_id DESC) = 1
)
SELECT *, NULL::BIGINT AS message_id FROM stored_artists ANTI JOIN deciding USING (ArtistId)
UNION ALL
SELECT ArtistId, ArtistName, Followers, Popularity, message_id FROM deciding WHERE outcome = 'stored'
