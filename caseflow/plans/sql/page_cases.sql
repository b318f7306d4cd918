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
cases AS (
  SELECT source, case_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS event_count,
         (round_even(CAST((CAST(epoch_us(max(event_time)) - epoch_us(min(event_time)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS cycle_time_mins,
         arg_min(priority, (event_time, seq)) FILTER (WHERE priority IS NOT NULL) AS priority,
         arg_min(category, (event_time, seq)) FILTER (WHERE category IS NOT NULL) AS category
  FROM clean GROUP BY source, case_id
)
SELECT source, case_id, start_time, end_time, event_count, cycle_time_mins, priority, category,
       (SELECT count(*) FROM cases) AS total, CAST(ceil((SELECT count(*) FROM cases) / 100.0) AS BIGINT) AS pages
FROM cases ORDER BY cycle_time_mins DESC NULLS LAST, source, case_id LIMIT 100
