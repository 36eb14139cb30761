SELECT re.routine_id, re.exercise_id, e.name, e.description, e.image_url, re.sets, re.position
FROM routine_exercises re JOIN exercises e ON e.id = re.exercise_id
