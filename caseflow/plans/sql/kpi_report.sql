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
v AS (SELECT (SELECT count(*) FROM tcases) AS total_cases, (SELECT count(*) FROM tevents) AS total_events,
       CASE WHEN (SELECT count(*) FROM tcases) = 0 THEN 0.0 ELSE (round_even(CAST(CAST((SELECT count(*) FROM tevents) AS DOUBLE) / (SELECT count(*) FROM tcases) AS DOUBLE) * 100.0, 0) / 100.0) END AS avg_events_per_case),
cy AS (SELECT coalesce((round_even(CAST(sum(k) AS DOUBLE) / CAST(count(k) AS DOUBLE) / 60.0, 0) / 100.0), 0.0) AS avg_cycle_hrs, coalesce((round_even(round_even(quantile_cont(k, 0.5) / 60.0 * 1000.0, 0) / 1000.0, 0) / 100.0), 0.0) AS median_cycle_hrs,
       coalesce((round_even(CAST(min(cycle_time_mins) / 60.0 AS DOUBLE) * 100.0, 0) / 100.0), 0.0) AS min_cycle_hrs, coalesce((round_even(CAST(max(cycle_time_mins) / 60.0 AS DOUBLE) * 100.0, 0) / 100.0), 0.0) AS max_cycle_hrs,
       coalesce((round_even(round_even(quantile_cont(k, 0.5) / 60.0 * 1000.0, 0) / 1000.0, 0) / 100.0), 0.0) AS p50_cycle_hrs, coalesce((round_even(round_even(quantile_cont(k, 0.75) / 60.0 * 1000.0, 0) / 1000.0, 0) / 100.0), 0.0) AS p75_cycle_hrs,
       coalesce((round_even(round_even(quantile_cont(k, 0.9) / 60.0 * 1000.0, 0) / 1000.0, 0) / 100.0), 0.0) AS p90_cycle_hrs, coalesce((round_even(round_even(quantile_cont(k, 0.95) / 60.0 * 1000.0, 0) / 1000.0, 0) / 100.0), 0.0) AS p95_cycle_hrs
FROM (SELECT *, CAST(round_even(CAST(cycle_time_mins AS DOUBLE) * 100.0, 0) AS BIGINT) AS k FROM tcases WHERE cycle_time_mins IS NOT NULL)),
s AS (SELECT 48.0::DOUBLE AS sla_threshold_hrs, count(*) FILTER (WHERE resolution_time_hrs > 48) AS sla_breached,
       count(*) - count(*) FILTER (WHERE resolution_time_hrs > 48) AS sla_compliant,
       (CASE WHEN coalesce(count(*), 0) = 0 THEN 0.0 ELSE round_even(10000.0 * CAST(count(*) FILTER (WHERE resolution_time_hrs > 48) AS DOUBLE) / CAST(count(*) AS DOUBLE), 0) / 100.0 END) AS sla_breach_rate
FROM tcases),
r AS (SELECT (SELECT count(*) FROM tcases WHERE resolved) AS resolved_cases,
       (CASE WHEN coalesce((SELECT count(*) FROM tcases), 0) = 0 THEN 0.0 ELSE round_even(10000.0 * CAST((SELECT count(*) FROM tcases WHERE resolved) AS DOUBLE) / CAST((SELECT count(*) FROM tcases) AS DOUBLE), 0) / 100.0 END) AS resolution_rate,
       (CASE WHEN coalesce((SELECT count(*) FROM tcases), 0) = 0 THEN 0.0 ELSE round_even(10000.0 * CAST((SELECT count(*) FROM tcases WHERE escalated) AS DOUBLE) / CAST((SELECT count(*) FROM tcases) AS DOUBLE), 0) / 100.0 END) AS escalation_rate,
       (SELECT CASE WHEN count(DISTINCT (DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER))) = 0 THEN 0.0
                    ELSE (round_even(CAST(CAST(count(*) AS DOUBLE) / count(DISTINCT (DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER))) AS DOUBLE) * 10.0, 0) / 10.0) END
        FROM tevents WHERE activity = 'ticket resolved') AS throughput_per_day)
SELECT * FROM v, cy, s, r
