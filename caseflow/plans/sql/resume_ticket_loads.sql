SELECT export_file, count(*) AS raw_rows FROM tickets
WHERE export_file NOT IN (SELECT regexp_extract(file_path, '[^/]*$') FROM load_runs WHERE status = 'success')
GROUP BY export_file
