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
seqs AS (
  SELECT source, case_id,
         list(activity ORDER BY event_time, seq) AS variant,
         CAST(count(*) AS INTEGER) AS step_count,
         arg_min_null(priority, (event_time, seq)) AS priority,
         arg_min_null(category, (event_time, seq)) AS category,
         (round_even(CAST((CAST(epoch_us(max(event_time)) - epoch_us(min(event_time)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS cycle_time_mins
  FROM clean GROUP BY source, case_id
),
c AS (SELECT priority, variant, count(*) AS count FROM seqs WHERE priority IS NOT NULL GROUP BY ALL)
SELECT priority, variant, array_to_string(variant, ' → ') AS variant_str, count,
       (CASE WHEN coalesce(sum(count) OVER (PARTITION BY priority), 0) = 0 THEN 0.0 ELSE round_even(10000.0 * CAST(count AS DOUBLE) / CAST(sum(count) OVER (PARTITION BY priority) AS DOUBLE), 0) / 100.0 END) AS pct_of_group
FROM c QUALIFY row_number() OVER (PARTITION BY priority ORDER BY count DESC, variant) <= 3
