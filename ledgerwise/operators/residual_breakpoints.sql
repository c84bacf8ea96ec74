WITH b AS (SELECT MIN(spend_actual_vs_pred) AS lo, MAX(spend_actual_vs_pred) AS hi FROM residuals),
points AS (
    SELECT CAST(i AS INTEGER) AS point,
           CAST(floor(CASE WHEN i = 9 THEN hi ELSE lo + i * ((hi - lo) / 9) END) AS BIGINT) AS threshold
    FROM b, range(10) t(i)
)
SELECT p.point, p.threshold,
       (SELECT COUNT(*) FROM residuals r WHERE r.spend_actual_vs_pred <= p.threshold) AS customers
FROM points p
