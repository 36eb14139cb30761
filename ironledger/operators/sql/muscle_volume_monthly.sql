WITH w AS (
  SELECT id AS workout_id, user_id, date_trunc('month', CAST(date AS DATE)) AS day
  FROM workouts
  WHERE CAST(date AS DATE) BETWEEN DATE '$month_first' AND DATE '$month_last'
),
t AS (
  SELECT workout_exercise_id, SUM(weight * reps) AS volume
  FROM workout_exercise_sets GROUP BY workout_exercise_id
),
f AS (
  SELECT w.user_id, e.muscle_group_id, mg.name, w.day, t.volume
  FROM workout_exercises we
  JOIN w ON we.workout_id = w.workout_id
  JOIN exercises e ON e.id = we.exercise_id
  JOIN muscle_groups mg ON mg.id = e.muscle_group_id
  LEFT JOIN t ON t.workout_exercise_id = we.id
),
k AS (SELECT DISTINCT user_id, muscle_group_id, name FROM f),
d AS (SELECT user_id, muscle_group_id, day, COALESCE(SUM(volume), 0) AS v FROM f GROUP BY ALL),
axis AS (
  SELECT CAST(generate_series AS DATE) AS day
  FROM generate_series(DATE '$month_first', DATE '$month_last', INTERVAL 1 MONTH)
),
s AS (
  SELECT k.user_id, k.muscle_group_id, k.name,
         list(CAST(COALESCE(d.v, 0) AS DECIMAL(38,2)) ORDER BY axis.day) AS volumes
  FROM k CROSS JOIN axis
  LEFT JOIN d ON d.user_id = k.user_id AND d.muscle_group_id = k.muscle_group_id AND d.day = axis.day
  GROUP BY k.user_id, k.muscle_group_id, k.name
)
SELECT user_id, muscle_group_id, name, volumes,
       CAST(greatest(list_max(volumes), 0) AS DECIMAL(38,2)) AS best_volume
FROM s
