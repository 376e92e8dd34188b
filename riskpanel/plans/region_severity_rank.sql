-- Mean incident severity per curator region.
SELECT region, avg(severidad)::DOUBLE AS mean_severity, count(*)::BIGINT AS n,
       row_number() OVER (ORDER BY avg(severidad) DESC, region)::INTEGER AS rank
FROM incidents WHERE severidad IS NOT NULL GROUP BY region
