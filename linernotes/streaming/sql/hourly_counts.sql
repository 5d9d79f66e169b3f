-- uses: track_messages
SELECT
    to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (outcome = 'delete') AS deletes,
    count(*) FILTER (outcome = 'unnamed') AS unnamed,
    count(*) FILTER (outcome = 'too_short') AS too_short,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'stored') AS stored
FROM track_messages
GROUP BY ALL
