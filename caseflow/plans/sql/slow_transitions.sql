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
pairs AS (
  SELECT source, case_id,
         lag(activity) OVER (PARTITION BY source, case_id ORDER BY event_time, seq) AS from_activity,
         activity AS to_activity,
         (round_even(CAST((CAST(epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY source, case_id ORDER BY event_time, seq)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS gap_mins
  FROM clean
)
SELECT from_activity, to_activity, (round_even(CAST(sum(CAST(round_even(CAST(gap_mins AS DOUBLE) * 100.0, 0) AS BIGINT)) AS DOUBLE) / CAST(count(CAST(round_even(CAST(gap_mins AS DOUBLE) * 100.0, 0) AS BIGINT)) AS DOUBLE) / 1.0, 0) / 100.0) AS avg_gap_mins, (round_even(CAST(max(gap_mins) AS DOUBLE) * 100.0, 0) / 100.0) AS max_gap_mins, count(*) AS occurrences
FROM pairs WHERE from_activity IS NOT NULL
GROUP BY from_activity, to_activity
ORDER BY avg_gap_mins DESC, from_activity, to_activity LIMIT 10
