SELECT id, membership_name, price, days, active,
       CAST(row_number() OVER (ORDER BY days, id) AS INTEGER) AS rank
FROM memberships
