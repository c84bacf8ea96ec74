WITH b AS (
    SELECT CAST(floor(MIN(spend_actual_vs_pred)) AS BIGINT) AS flo,
           CAST(floor(MAX(spend_actual_vs_pred)) AS BIGINT) AS fhi
    FROM residuals
),
marks AS (
    SELECT m FROM b, range(CAST(ceil(flo / 300.0) AS BIGINT) * 300, fhi, 300) t(m)
    WHERE m >= flo AND m < fhi
)
SELECT m AS threshold, '$' || CAST(m AS VARCHAR) AS label,
       (SELECT COUNT(*) FROM residuals r WHERE r.spend_actual_vs_pred <= m) AS customers
FROM marks
