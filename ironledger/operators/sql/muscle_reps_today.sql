SELECT w.user_id, CAST(SUM(s.reps) AS BIGINT) AS total_reps
FROM workout_exercise_sets s
JOIN workout_exercises we ON we.id = s.workout_exercise_id
JOIN workouts w ON w.id = we.workout_id
JOIN exercises e ON e.id = we.exercise_id
WHERE CAST(w.date AS DATE) = DATE '$as_of' AND e.muscle_group_id = 3
GROUP BY w.user_id
