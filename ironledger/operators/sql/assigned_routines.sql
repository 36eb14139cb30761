SELECT DISTINCT w.user_id, w.routine_id, r.name
FROM workouts w JOIN routines r ON r.id = w.routine_id
