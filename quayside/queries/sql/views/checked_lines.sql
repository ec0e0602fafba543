-- Data lines with their JSON object, if they hold one, and its key.
SELECT *, json_text(line, '$.indicator_country_date') AS indicator_country_date,
       json_text(line, '$.date') AS date, json_text(line, '$.value') AS value
FROM (SELECT *, json_object_in(line_text) AS line FROM landed_lines WHERE ends_with(file_path, '.jsonl.gz'))
