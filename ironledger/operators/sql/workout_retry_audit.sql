WITH RECURSIVE posts AS (
    SELECT DISTINCT request_id, actor_id, body, received_at FROM api_requests
    WHERE method = 'POST' AND path = '/workouts' AND actor_id IS NOT NULL AND body IS NOT NULL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY actor_id, body ORDER BY received_at, request_id) AS place FROM posts),
chains AS (
    SELECT request_id, actor_id, body, received_at, place, request_id AS original_id, 1 AS attempt
    FROM placed WHERE place = 1
    UNION ALL
    SELECT p.request_id, p.actor_id, p.body, p.received_at, p.place,
           CASE WHEN p.received_at <= c.received_at + INTERVAL 60 SECOND THEN c.original_id ELSE p.request_id END,
           CASE WHEN p.received_at <= c.received_at + INTERVAL 60 SECOND THEN c.attempt + 1 ELSE 1 END
    FROM chains c JOIN placed p ON p.actor_id = c.actor_id AND p.body = c.body AND p.place = c.place + 1)
SELECT request_id, actor_id, original_id, attempt FROM chains WHERE attempt > 1
