-- uses: kept_tracks, kept_artists, rejected_rows
WITH kept AS (
    SELECT 'tracks' AS dataset, record_no, outcome, len(items) AS items FROM kept_tracks
    UNION ALL
    SELECT 'artists', record_no, outcome, len(items) FROM kept_artists
),
stops AS (
    SELECT 'tracks' AS dataset, min(record_no) AS failed_record_no FROM rejected_rows WHERE target LIKE 'Track%'
    UNION ALL
    SELECT 'artists', min(record_no) FROM rejected_rows WHERE target LIKE 'Artist%'
)
SELECT
    dataset,
    failed_record_no,
    count(*) FILTER (outcome = 'stored' AND coalesce(record_no <= failed_record_no, true)) AS entity_rows,
    coalesce(sum(items) FILTER (coalesce(record_no < failed_record_no, true)), 0)::BIGINT AS link_rows,
    count(*) FILTER (record_no > failed_record_no) AS skipped_records
FROM stops LEFT JOIN kept USING (dataset)
GROUP BY dataset, failed_record_no
