-- uses: clean_sales, clean_certs
WITH pairs AS (
    SELECT commune, energy_class, count(*) AS n, sum(price_m2) AS total
    FROM clean_sales JOIN clean_certs USING (commune)
    WHERE energy_class IN ('D', 'F', 'G') GROUP BY ALL
), towns AS (
    SELECT commune, target,
           sum(if(energy_class = 'D', n, 0)) AS d_n, sum(if(energy_class = 'D', total, 0)) AS d_total,
           sum(if(energy_class = target, n, 0)) AS own_n, sum(if(energy_class = target, total, 0)) AS own_total
    FROM (SELECT *, unnest(['F', 'G']) AS target FROM pairs) GROUP BY commune, target
), left_out AS (
    SELECT *, 100 - 100 * (sum(own_total) OVER rest / nullif(sum(own_n) OVER rest, 0))
                        / nullif(sum(d_total) OVER rest / nullif(sum(d_n) OVER rest, 0), 0) AS without_one
    FROM towns
    WINDOW rest AS (PARTITION BY target ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT target AS energy_class, count(commune) AS n_communes,
       100 - 100 * (sum(own_total) / nullif(sum(own_n), 0)) / nullif(sum(d_total) / nullif(sum(d_n), 0), 0)
           AS discount_pct,
       CASE WHEN count(without_one) = count(*) THEN sqrt((count(*) - 1) * var_pop(without_one)) END AS std_error,
       CASE WHEN count(without_one) = count(*) THEN min(without_one) END AS min_without_one,
       CASE WHEN count(without_one) = count(*) THEN max(without_one) END AS max_without_one
FROM (VALUES ('F'), ('G')) classes(target) LEFT JOIN left_out USING (target)
GROUP BY target
