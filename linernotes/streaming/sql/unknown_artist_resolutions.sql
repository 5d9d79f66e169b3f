-- uses: message_credits, stored_artists, artist_messages
SELECT
    credit.message_id,
    credit.ArtistId AS artist_id,
    artist.message_id AS artist_message_id,
    artist.changed_at AS artist_changed_at,
    artist.Followers AS followers
FROM (FROM message_credits ANTI JOIN stored_artists USING (ArtistId)) credit
LEFT JOIN artist_messages artist
    ON artist.ArtistId = credit.ArtistId
    AND artist.outcome = 'stored'
    AND abs(epoch_us(artist.changed_at) - epoch_us(credit.changed_at)) <= 168 * 3600e6
QUALIFY row_number() OVER (
    PARTITION BY credit.message_id, credit.ArtistId ORDER BY artist.changed_at, artist.message_id
) = 1
