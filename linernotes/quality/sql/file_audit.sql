-- uses: judged_files
SELECT
    dataset,
    file_id,
    status,
    if(status = 'ok', len(lines) - 1, NULL) AS records,
    if(status <> 'empty', nullif(min(file_id) OVER (PARTITION BY dataset, csv_text), file_id), NULL) AS copy_of
FROM judged_files
