WITH p AS (
  SELECT pm.date, pm.payment_method, m.price FROM paid_memberships pm
  JOIN memberships m ON m.id = pm.membership_id
  WHERE pm.date BETWEEN DATE '$first' AND DATE '$last'
),
ch(channel, method) AS (VALUES ('cash', 1), ('online', 2), ('all', NULL)),
axis AS (
  SELECT CAST(generate_series AS DATE) AS date
  FROM generate_series(DATE '$first', DATE '$last', INTERVAL 1 DAY)
)
SELECT ch.channel, CAST(DATE '$last' - axis.date + 1 AS INTEGER) AS id, axis.date,
       CAST(COALESCE((SELECT SUM(p.price) FROM p WHERE p.date = axis.date
                      AND (ch.method IS NULL OR p.payment_method = ch.method)), 0) AS DECIMAL(20,2)) AS total
FROM ch CROSS JOIN axis
