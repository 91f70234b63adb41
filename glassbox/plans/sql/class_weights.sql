-- Per-class training weights under three schemes.
WITH lab AS (SELECT * FROM applications WHERE risky IS NOT NULL),
tot AS (SELECT count(*) AS n, (3 * count(*) + 9) // 10 AS t FROM lab),
cls AS (SELECT risky, count(*) AS nc FROM lab GROUP BY risky),
q0 AS (SELECT c.risky, (tot.t * c.nc) // tot.n AS base, (tot.t * c.nc) % tot.n AS rem, tot.t FROM cls c, tot),
q1 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, risky) AS rr, t - sum(base) OVER () AS leftover FROM q0),
quota AS (SELECT risky, base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS q FROM q1),
ranked AS (SELECT lab.*, row_number() OVER (PARTITION BY risky ORDER BY
             ('0x' || substr(md5('33|split|' || application_id), 1, 13))::BIGINT, application_id) AS rk FROM lab),
split AS (SELECT ranked.*, rk <= quota.q AS is_test FROM ranked JOIN quota USING (risky)),
tr AS (SELECT risky, count(*)::BIGINT AS n_class FROM split WHERE NOT is_test GROUP BY risky),
t2 AS (SELECT *, sum(n_class) OVER () AS n, count(*) OVER () AS k FROM tr)
SELECT 'none' AS scheme, risky, n_class, 1.0::DOUBLE AS weight FROM t2
UNION ALL SELECT 'balanced', risky, n_class, (n / (k * n_class))::DOUBLE FROM t2
UNION ALL SELECT 'explicit', risky, n_class, (CASE risky WHEN 0 THEN 1.0 WHEN 1 THEN 5.0 ELSE 1.0 END)::DOUBLE FROM t2
