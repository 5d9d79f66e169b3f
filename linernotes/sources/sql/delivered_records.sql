-- uses: judged_files
SELECT dataset, file_id, [line[list_position(header, field)] FOR field IN fields] AS c
FROM (
    SELECT dataset, file_id, fields, lines[1] AS header, unnest(lines[2:]) AS line FROM judged_files WHERE status = 'ok'
)
