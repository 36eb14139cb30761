SELECT 'workouts.user_id' AS child, 'users.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows
FROM workouts
UNION ALL
SELECT 'routines.coach_id' AS child, 'users.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE coach_id IS NOT NULL AND coach_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE coach_id IS NULL) AS BIGINT) AS null_rows
FROM routines
UNION ALL
SELECT 'paid_memberships.user_id' AS child, 'users.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows
FROM paid_memberships
UNION ALL
SELECT 'user_weight.user_id' AS child, 'users.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows
FROM user_weight
UNION ALL
SELECT 'workouts.routine_id' AS child, 'routines.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE routine_id IS NOT NULL AND routine_id NOT IN (SELECT id FROM routines WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE routine_id IS NULL) AS BIGINT) AS null_rows
FROM workouts
UNION ALL
SELECT 'routine_exercises.routine_id' AS child, 'routines.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE routine_id IS NOT NULL AND routine_id NOT IN (SELECT id FROM routines WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE routine_id IS NULL) AS BIGINT) AS null_rows
FROM routine_exercises
UNION ALL
SELECT 'workout_exercises.exercise_id' AS child, 'exercises.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE exercise_id IS NOT NULL AND exercise_id NOT IN (SELECT id FROM exercises WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE exercise_id IS NULL) AS BIGINT) AS null_rows
FROM workout_exercises
UNION ALL
SELECT 'routine_exercises.exercise_id' AS child, 'exercises.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE exercise_id IS NOT NULL AND exercise_id NOT IN (SELECT id FROM exercises WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE exercise_id IS NULL) AS BIGINT) AS null_rows
FROM routine_exercises
UNION ALL
SELECT 'workout_exercises.workout_id' AS child, 'workouts.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE workout_id IS NOT NULL AND workout_id NOT IN (SELECT id FROM workouts WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE workout_id IS NULL) AS BIGINT) AS null_rows
FROM workout_exercises
UNION ALL
SELECT 'workout_exercise_sets.workout_exercise_id' AS child, 'workout_exercises.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE workout_exercise_id IS NOT NULL AND workout_exercise_id NOT IN (SELECT id FROM workout_exercises WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE workout_exercise_id IS NULL) AS BIGINT) AS null_rows
FROM workout_exercise_sets
UNION ALL
SELECT 'exercises.muscle_group_id' AS child, 'muscle_groups.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE muscle_group_id IS NOT NULL AND muscle_group_id NOT IN (SELECT id FROM muscle_groups WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE muscle_group_id IS NULL) AS BIGINT) AS null_rows
FROM exercises
UNION ALL
SELECT 'paid_memberships.membership_id' AS child, 'memberships.id' AS parent,
  CAST(COUNT(*) FILTER (WHERE membership_id IS NOT NULL AND membership_id NOT IN (SELECT id FROM memberships WHERE id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE membership_id IS NULL) AS BIGINT) AS null_rows
FROM paid_memberships
