SELECT ticket_id AS case_id, export_file, try_strptime(date_created, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS created_at, try_strptime(date_resolved, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS resolved_at,
       regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g') AS category, regexp_replace(subcategory, '^[ \t]+|[ \t]+$', '', 'g') AS subcategory, regexp_replace(priority, '^[ \t]+|[ \t]+$', '', 'g') AS priority,
       regexp_replace(status, '^[ \t]+|[ \t]+$', '', 'g') AS current_status, regexp_replace(assigned_team, '^[ \t]+|[ \t]+$', '', 'g') AS resource, escalated,
       CASE WHEN isnan(resolution_time_hrs) THEN NULL ELSE resolution_time_hrs END AS resolution_time_hrs
FROM tickets WHERE try_strptime(date_created, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) IS NOT NULL
