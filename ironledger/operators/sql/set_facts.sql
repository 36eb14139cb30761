SELECT w.id AS workout_id, w.user_id, CAST(w.date AS DATE) AS workout_date, s.workout_exercise_id,
       we.exercise_id, mg.id AS muscle_group_id, s.set_number, s.weight, s.reps,
       CAST(s.weight * s.reps AS DECIMAL(21,2)) AS volume
FROM workout_exercise_sets s
JOIN workout_exercises we ON we.id = s.workout_exercise_id
JOIN workouts w ON w.id = we.workout_id
LEFT JOIN exercises e ON e.id = we.exercise_id
LEFT JOIN muscle_groups mg ON mg.id = e.muscle_group_id
