WITH p AS (
  SELECT pm.date, pm.payment_method, m.price FROM paid_memberships pm
  JOIN memberships m ON m.id = pm.membership_id
),
ch(channel, method) AS (VALUES ('cash', 1), ('online', 2), ('all', NULL)),
buckets AS (
  SELECT 'week' AS period, strftime(CAST(generate_series AS DATE), '%Y-%m-%d') AS bucket,
         CAST(generate_series AS DATE) AS lo, CAST(generate_series AS DATE) AS hi
  FROM generate_series(DATE '$week_first', DATE '$as_of', INTERVAL 1 DAY)
  UNION ALL
  SELECT 'month', strftime(CAST(generate_series AS DATE), '%Y-%m-%d'),
         CAST(generate_series AS DATE), CAST(generate_series AS DATE)
  FROM generate_series(DATE '$month30_first', DATE '$as_of', INTERVAL 1 DAY)
  UNION ALL
  SELECT 'year', strftime(CAST(generate_series AS DATE), '%Y-%m'),
         CAST(generate_series AS DATE), CAST(last_day(CAST(generate_series AS DATE)) AS DATE)
  FROM generate_series(DATE '$month_first', DATE '$month_last', INTERVAL 1 MONTH)
)
SELECT ch.channel, b.period, b.bucket,
       CAST(COALESCE((SELECT SUM(p.price) FROM p WHERE p.date BETWEEN b.lo AND b.hi
                      AND (ch.method IS NULL OR p.payment_method = ch.method)), 0) AS DECIMAL(20,2)) AS total
FROM ch CROSS JOIN buckets b
