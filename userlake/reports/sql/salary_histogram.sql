WITH amounts AS (
    SELECT CAST(CAST(CAST(salario AS VARCHAR) AS DECIMAL(28, 2)) * 100 AS HUGEINT) AS cents
    FROM raw_users
    WHERE isfinite(salario)
), binned AS (
    SELECT min(cents) OVER () AS lo, max(cents) OVER () AS hi,
           CAST(if(hi = lo, 0, least(20 * (cents - lo) // (hi - lo), 19)) AS INTEGER) AS bin
    FROM amounts
)
SELECT bin, (lo + bin * (hi - lo) / 20) / 100 AS bin_lo, (lo + (bin + 1) * (hi - lo) / 20) / 100 AS bin_hi,
       count(*) AS "count"
FROM binned
GROUP BY bin, lo, hi
