WITH k AS (SELECT id, email, lower(strip_accents(email)) AS k FROM users),
f AS (SELECT k, min(id) AS first_id FROM k WHERE email IS NOT NULL GROUP BY k)
SELECT k.id, CASE WHEN k.email IS NULL THEN 'missing_email'
                  WHEN k.id = f.first_id THEN 'ok' ELSE 'email_exists' END AS outcome
FROM k LEFT JOIN f ON f.k = k.k
