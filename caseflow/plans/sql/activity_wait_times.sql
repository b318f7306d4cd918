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
)
SELECT activity, (round_even(CAST(sum(k) AS DOUBLE) / CAST(count(k) AS DOUBLE) / 1.0, 0) / 100.0) AS avg_wait_mins, (round_even(round_even(quantile_cont(k, 0.5) / 1.0 * 1000.0, 0) / 1000.0, 0) / 100.0) AS median_wait_mins, (round_even(round_even(quantile_cont(k, 0.9) / 1.0 * 1000.0, 0) / 1000.0, 0) / 100.0) AS p90_wait_mins,
       (round_even(CAST(max(wait_time_mins) AS DOUBLE) * 100.0, 0) / 100.0) AS max_wait_mins, count(*) AS occurrences
FROM (SELECT *, CAST(round_even(CAST(wait_time_mins AS DOUBLE) * 100.0, 0) AS BIGINT) AS k FROM timed WHERE wait_time_mins > 0)
GROUP BY activity
