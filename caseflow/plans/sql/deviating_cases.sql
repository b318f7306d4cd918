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
per_variant AS (
  SELECT variant, count(*) AS count, (round_even(CAST(sum(CAST(round_even(CAST(cycle_time_mins AS DOUBLE) * 100.0, 0) AS BIGINT)) AS DOUBLE) / CAST(count(CAST(round_even(CAST(cycle_time_mins AS DOUBLE) * 100.0, 0) AS BIGINT)) AS DOUBLE) / 1.0, 0) / 100.0) AS avg_cycle_mins
  FROM seqs GROUP BY variant
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, variant) AS INTEGER) AS rank, variant,
         array_to_string(variant, ' → ') AS variant_str, count,
         (CASE WHEN coalesce((SELECT count(*) FROM seqs), 0) = 0 THEN 0.0 ELSE round_even(10000.0 * CAST(count AS DOUBLE) / CAST((SELECT count(*) FROM seqs) AS DOUBLE), 0) / 100.0 END) AS pct,
         avg_cycle_mins, variant[-1] = 'close' AS is_happy_path, CAST(len(variant) AS INTEGER) AS step_count
  FROM per_variant WHERE count >= 5
  ORDER BY count DESC, variant LIMIT 10
),
ideal AS (
  SELECT * FROM top ORDER BY is_happy_path DESC, rank LIMIT 1
)
SELECT s.source, s.case_id, s.variant, array_to_string(s.variant, ' → ') AS variant_str, s.cycle_time_mins, s.priority, s.category
FROM seqs s, ideal i WHERE s.variant <> i.variant
ORDER BY s.cycle_time_mins DESC NULLS LAST, s.source, s.case_id LIMIT 50
