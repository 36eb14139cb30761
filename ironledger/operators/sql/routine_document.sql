SELECT r.id, r.name, r.coach_id,
       COALESCE((SELECT list({'id': e.id, 'name': e.name, 'sets': re.sets, 'position': re.position,
                               'image_url': e.image_url} ORDER BY re.position NULLS FIRST, e.id)
                 FROM routine_exercises re JOIN exercises e ON e.id = re.exercise_id
                 WHERE re.routine_id = r.id), []) AS exercises
FROM routines r
