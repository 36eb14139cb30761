SELECT w.user_id, we.exercise_id, s.weight, s.reps, e.muscle_group_id, s.date
FROM workout_exercise_sets s
JOIN workout_exercises we ON we.id = s.workout_exercise_id
JOIN workouts w ON w.id = we.workout_id
LEFT JOIN exercises e ON e.id = we.exercise_id
