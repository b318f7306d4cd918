WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticket_id ORDER BY try_strptime(regexp_extract(export_file, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') DESC NULLS LAST) AS pick
    FROM tickets
  ) WHERE pick = 1
),
trows AS (
  SELECT ticket_id AS case_id, export_file, try_strptime(date_created, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS created_at, try_strptime(date_resolved, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS resolved_at,
         regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g') AS category, regexp_replace(subcategory, '^[ \t]+|[ \t]+$', '', 'g') AS subcategory, regexp_replace(priority, '^[ \t]+|[ \t]+$', '', 'g') AS priority,
         regexp_replace(status, '^[ \t]+|[ \t]+$', '', 'g') AS current_status, regexp_replace(assigned_team, '^[ \t]+|[ \t]+$', '', 'g') AS resource, escalated,
         CASE WHEN isnan(resolution_time_hrs) THEN NULL ELSE resolution_time_hrs END AS resolution_time_hrs
  FROM latest
),
trows_ok AS (SELECT * FROM trows WHERE created_at IS NOT NULL),
tev0 AS (
  SELECT case_id, 'ticket opened' AS activity, created_at AS "timestamp", 0 AS seq, * EXCLUDE (case_id) FROM trows_ok
  UNION ALL
  SELECT case_id, 'ticket escalated', created_at + INTERVAL 1 HOUR, 1, * EXCLUDE (case_id) FROM trows_ok WHERE escalated
  UNION ALL
  SELECT case_id, 'ticket resolved', resolved_at, 2, * EXCLUDE (case_id) FROM trows_ok WHERE resolved_at IS NOT NULL
  UNION ALL
  SELECT case_id, 'status: ' || coalesce(lower(current_status), 'unknown'), created_at + INTERVAL 2 HOUR, 3, * EXCLUDE (case_id)
  FROM trows_ok WHERE resolved_at IS NULL
),
tevents AS (
  SELECT 'helpdesk' AS source, case_id, activity, "timestamp", CAST(seq AS INTEGER) AS seq, resource, category, subcategory,
         priority, current_status, escalated, resolution_time_hrs,
         (round_even(CAST((CAST(epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY case_id ORDER BY "timestamp", seq)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS wait_time_mins,
         (round_even(CAST((CAST(epoch_us(max("timestamp") OVER (PARTITION BY case_id)) - epoch_us(min("timestamp") OVER (PARTITION BY case_id)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS cycle_time_mins
  FROM tev0
),
tcases AS (
  SELECT case_id, 'helpdesk' AS source,
         arg_min(category, ("timestamp", seq)) FILTER (WHERE category IS NOT NULL) AS category,
         arg_min(priority, ("timestamp", seq)) FILTER (WHERE priority IS NOT NULL) AS priority,
         arg_min(escalated, ("timestamp", seq)) FILTER (WHERE escalated IS NOT NULL) AS escalated,
         min("timestamp") AS start_time, max("timestamp") AS end_time,
         (round_even(CAST((CAST(epoch_us(max("timestamp")) - epoch_us(min("timestamp")) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS cycle_time_mins,
         CAST(count(*) AS INTEGER) AS event_count,
         arg_min(resolution_time_hrs, ("timestamp", seq)) FILTER (WHERE resolution_time_hrs IS NOT NULL) AS resolution_time_hrs,
         bool_or(activity = 'ticket resolved') AS resolved
  FROM tevents GROUP BY case_id
),
per_case AS (
  SELECT source, case_id,
         CAST(sum(k) AS DOUBLE) / CAST(count(k) AS DOUBLE) / 100.0 AS avg_wait_mins,
         min("timestamp") AS first_event_time
  FROM (SELECT *, CAST(round_even(CAST(wait_time_mins AS DOUBLE) * 100.0, 0) AS BIGINT) AS k FROM tevents) GROUP BY ALL
),
res AS (
  SELECT source, case_id, first(resource ORDER BY n DESC, resource) AS resource
  FROM (SELECT source, case_id, resource, count(*) AS n FROM tevents WHERE resource IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
feats AS (
  SELECT c.source, c.case_id, c.category, c.priority, c.escalated, c.event_count, c.cycle_time_mins,
         c.resolution_time_hrs, p.avg_wait_mins, r.resource, p.first_event_time
  FROM tcases c JOIN per_case p USING (source, case_id) LEFT JOIN res r USING (source, case_id)
  WHERE c.resolution_time_hrs > 0
),
labels AS (
  SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code
  FROM (
    SELECT DISTINCT 'category' AS feature, coalesce(regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g'), 'unknown') AS value FROM feats
    UNION
    SELECT DISTINCT 'team', coalesce(regexp_replace(resource, '^[ \t]+|[ \t]+$', '', 'g'), 'unknown') FROM feats
  )
)
SELECT * FROM feats
