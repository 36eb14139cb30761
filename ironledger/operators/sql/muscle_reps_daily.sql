WITH w AS (
  SELECT id AS workout_id, user_id, CAST(date AS DATE) AS day FROM workouts
  WHERE CAST(date AS DATE) BETWEEN DATE '$first' AND DATE '$last'
),
f AS (
  SELECT w.user_id, e.muscle_group_id, mg.name, w.day, s.reps
  FROM workout_exercise_sets s
  JOIN workout_exercises we ON we.id = s.workout_exercise_id
  JOIN w ON we.workout_id = w.workout_id
  JOIN exercises e ON e.id = we.exercise_id
  JOIN muscle_groups mg ON mg.id = e.muscle_group_id
),
k AS (SELECT DISTINCT user_id, muscle_group_id, name FROM f),
d AS (SELECT user_id, muscle_group_id, day, COALESCE(SUM(reps), 0) AS v FROM f GROUP BY ALL),
axis AS (
  SELECT CAST(generate_series AS DATE) AS day
  FROM generate_series(DATE '$first', DATE '$last', INTERVAL 1 DAY)
),
s AS (
  SELECT k.user_id, k.muscle_group_id, k.name,
         list(CAST(COALESCE(d.v, 0) AS BIGINT) ORDER BY axis.day) AS total_reps
  FROM k CROSS JOIN axis
  LEFT JOIN d ON d.user_id = k.user_id AND d.muscle_group_id = k.muscle_group_id AND d.day = axis.day
  GROUP BY k.user_id, k.muscle_group_id, k.name
)
SELECT user_id, muscle_group_id, name, total_reps, CAST(greatest(list_max(total_reps), 0) AS BIGINT) AS best_reps
FROM s
