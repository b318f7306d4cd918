WITH clean AS (
  SELECT source, case_id, activity, event_time, seq, resource, priority, category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, case_id, activity, event_time
      ORDER BY seq, resource NULLS FIRST, priority NULLS FIRST, category NULLS FIRST) AS dup
    FROM (
      SELECT source, case_id, lower(regexp_replace(activity, '^[ \t]+|[ \t]+$', '', 'g')) AS activity, event_time AT TIME ZONE 'UTC' AS event_time,
             event_id AS seq, resource,
             regexp_replace(priority, '^[ \t]+|[ \t]+$', '', 'g') AS priority, regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g') AS category
      FROM log_events
      WHERE case_id IS NOT NULL AND activity IS NOT NULL AND event_time IS NOT NULL
    )
  )
  WHERE dup = 1
),
timed AS (
  SELECT source, case_id, activity, event_time AS "timestamp", seq, coalesce(resource, 'unknown') AS resource,
         priority, category,
         (round_even(CAST((CAST(epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY source, case_id ORDER BY event_time, seq)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS wait_time_mins,
         (round_even(CAST((CAST(epoch_us(max(event_time) OVER (PARTITION BY source, case_id)) - epoch_us(min(event_time) OVER (PARTITION BY source, case_id)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS cycle_time_mins
  FROM clean
),
pairs AS (
  SELECT lag(activity) OVER (PARTITION BY source, case_id ORDER BY event_time, seq) AS from_activity, activity AS to_activity,
         (round_even(CAST((CAST(epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY source, case_id ORDER BY event_time, seq)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS gap_mins
  FROM clean
),
waits AS (
  SELECT activity, (round_even(CAST(sum(k) AS DOUBLE) / CAST(count(k) AS DOUBLE) / 1.0, 0) / 100.0) AS avg_wait_mins
  FROM (SELECT *, CAST(round_even(CAST(wait_time_mins AS DOUBLE) * 100.0, 0) AS BIGINT) AS k FROM timed WHERE wait_time_mins > 0) GROUP BY activity
),
slow AS (
  SELECT from_activity, to_activity, (round_even(CAST(sum(CAST(round_even(CAST(gap_mins AS DOUBLE) * 100.0, 0) AS BIGINT)) AS DOUBLE) / CAST(count(CAST(round_even(CAST(gap_mins AS DOUBLE) * 100.0, 0) AS BIGINT)) AS DOUBLE) / 1.0, 0) / 100.0) AS avg_gap_mins
  FROM pairs WHERE from_activity IS NOT NULL GROUP BY ALL
),
per_case AS (SELECT source, case_id, max(n) AS m FROM (SELECT source, case_id, activity, count(*) AS n FROM clean GROUP BY ALL) GROUP BY ALL)
SELECT (SELECT activity FROM waits ORDER BY avg_wait_mins DESC, activity LIMIT 1) AS top_bottleneck_activity,
       (SELECT avg_wait_mins FROM waits ORDER BY avg_wait_mins DESC, activity LIMIT 1) AS top_bottleneck_wait_mins,
       (SELECT from_activity || ' → ' || to_activity FROM slow ORDER BY avg_gap_mins DESC, from_activity, to_activity LIMIT 1) AS slowest_transition,
       (SELECT avg_gap_mins FROM slow ORDER BY avg_gap_mins DESC, from_activity, to_activity LIMIT 1) AS slowest_transition_mins,
       (SELECT count(*) FILTER (WHERE m > 1) FROM per_case) AS total_rework_cases,
       (SELECT (CASE WHEN coalesce(count(*), 0) = 0 THEN 0.0 ELSE round_even(10000.0 * CAST(count(*) FILTER (WHERE m > 1) AS DOUBLE) / CAST(count(*) AS DOUBLE), 0) / 100.0 END) FROM per_case) AS rework_rate
