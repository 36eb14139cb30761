WITH RECURSIVE o AS (
  SELECT pm.id, pm.user_id, pm.date, pm.expiry_date, m.days,
         row_number() OVER (PARTITION BY pm.user_id ORDER BY pm.date, pm.id) AS k
  FROM paid_memberships pm LEFT JOIN memberships m ON m.id = pm.membership_id
),
r(user_id, k, id, replayed, last) AS (
  SELECT user_id, k, id,
         CASE WHEN days IS NOT NULL THEN date + days END,
         CASE WHEN days IS NOT NULL THEN date + days END
  FROM o WHERE k = 1
  UNION ALL
  SELECT o.user_id, o.k, o.id,
         CASE WHEN o.days IS NOT NULL THEN
           (CASE WHEN r.last IS NOT NULL AND r.last >= o.date THEN r.last ELSE o.date END) + o.days END,
         CASE WHEN o.days IS NOT NULL THEN
           (CASE WHEN r.last IS NOT NULL AND r.last >= o.date THEN r.last ELSE o.date END) + o.days
           ELSE r.last END
  FROM r JOIN o ON o.user_id = r.user_id AND o.k = r.k + 1
)
SELECT o.id, o.user_id, CAST(r.replayed AS DATE) AS replayed_expiry, o.expiry_date AS stored_expiry,
       COALESCE(CAST(r.replayed AS DATE) = o.expiry_date, false) AS matches
FROM o JOIN r ON r.id = o.id
