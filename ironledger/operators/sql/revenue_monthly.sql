WITH p AS (
  SELECT strftime(pm.date, '%Y-%m') AS month, pm.payment_method, m.price FROM paid_memberships pm
  JOIN memberships m ON m.id = pm.membership_id
  WHERE pm.date BETWEEN DATE '$month_first' AND DATE '$month_last'
),
ch(channel, method) AS (VALUES ('cash', 1), ('online', 2), ('all', NULL)),
axis AS (
  SELECT strftime(CAST(generate_series AS DATE), '%Y-%m') AS month
  FROM generate_series(DATE '$month_first', DATE '$month_last', INTERVAL 1 MONTH)
)
SELECT ch.channel, axis.month,
       CAST(COALESCE((SELECT SUM(p.price) FROM p WHERE p.month = axis.month
                      AND (ch.method IS NULL OR p.payment_method = ch.method)), 0) AS DECIMAL(20,2)) AS total
FROM ch CROSS JOIN axis
