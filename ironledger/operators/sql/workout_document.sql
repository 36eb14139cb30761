WITH logged AS (
    SELECT workout_exercise_id, set_number, weight, reps, weight * reps AS volume,
           CASE WHEN set_number > 1000 THEN (set_number - 1) // 1000 ELSE 0 END AS page
    FROM workout_exercise_sets),
listed AS (
    SELECT we.id, we.workout_id, e.name, e.image_url, we.sets, we.position
    FROM workout_exercises we JOIN exercises e ON e.id = we.exercise_id),
volumes AS (SELECT workout_exercise_id AS id, sum(volume) AS volume FROM logged GROUP BY ALL),
pages AS (
    SELECT id, 0 AS page FROM workouts
    UNION
    SELECT li.workout_id, lo.page FROM listed li JOIN logged lo ON lo.workout_exercise_id = li.id WHERE lo.page > 0),
page_sets AS (
    SELECT workout_exercise_id AS id, page,
           list({'set_number': set_number, 'weight': weight, 'reps': reps, 'volume': volume}
                ORDER BY set_number NULLS FIRST, weight NULLS FIRST, reps NULLS FIRST) AS exercise_sets
    FROM logged GROUP BY ALL),
items AS (
    SELECT li.workout_id AS id, p.page,
           list({'id': li.id, 'name': li.name, 'image_url': li.image_url, 'sets': li.sets, 'position': li.position,
                 'volume': v.volume, 'exercise_sets': coalesce(s.exercise_sets, [])}
                ORDER BY li.position NULLS FIRST, li.id) AS exercises
    FROM pages p JOIN listed li ON li.workout_id = p.id
    LEFT JOIN page_sets s ON s.id = li.id AND s.page = p.page
    LEFT JOIN volumes v ON v.id = li.id
    WHERE p.page = 0 OR s.id IS NOT NULL
    GROUP BY ALL),
totals AS (
    SELECT we.workout_id AS id, sum(v.volume) AS total_volume
    FROM workout_exercises we JOIN volumes v ON v.id = we.id GROUP BY ALL)
SELECT w.id, p.page, w.name, w.description, w.date, w.time, coalesce(t.total_volume, 0) AS total_volume,
       coalesce(i.exercises, []) AS exercises
FROM workouts w JOIN pages p ON p.id = w.id
LEFT JOIN items i ON i.id = p.id AND i.page = p.page
LEFT JOIN totals t ON t.id = w.id
