WITH r AS (
  SELECT id, user_id, CAST(date AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS rank
  FROM workouts
),
f AS (
  SELECT r.user_id, r.day, e.muscle_group_id, mg.name, 1 AS vol
  FROM workout_exercise_sets s
  JOIN workout_exercises we ON we.id = s.workout_exercise_id
  JOIN r ON r.id = we.workout_id AND r.rank <= 7
  JOIN exercises e ON e.id = we.exercise_id
  JOIN muscle_groups mg ON mg.id = e.muscle_group_id
),
axis AS (SELECT DISTINCT user_id, day FROM f),
g AS (SELECT DISTINCT user_id, muscle_group_id, name FROM f),
d AS (SELECT user_id, muscle_group_id, day, SUM(vol) AS v FROM f GROUP BY ALL)
SELECT g.user_id, axis.day AS date, g.muscle_group_id, g.name, CAST(COALESCE(d.v, 0) AS BIGINT) AS sets
FROM g JOIN axis ON axis.user_id = g.user_id
LEFT JOIN d ON d.user_id = g.user_id AND d.muscle_group_id = g.muscle_group_id AND d.day = axis.day
