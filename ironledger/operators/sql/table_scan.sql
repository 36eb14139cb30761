SELECT 'users' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM users
UNION ALL
SELECT 'muscle_groups' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM muscle_groups
UNION ALL
SELECT 'exercises' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM exercises
UNION ALL
SELECT 'memberships' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM memberships
UNION ALL
SELECT 'routines' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM routines
UNION ALL
SELECT 'routine_exercises' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM routine_exercises
UNION ALL
SELECT 'workouts' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM workouts
UNION ALL
SELECT 'workout_exercises' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM workout_exercises
UNION ALL
SELECT 'workout_exercise_sets' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM workout_exercise_sets
UNION ALL
SELECT 'paid_memberships' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM paid_memberships
UNION ALL
SELECT 'user_weight' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM user_weight
UNION ALL
SELECT 'api_requests' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM api_requests
