-- Curated incidents per day, every row counted.
SELECT fecha,
       count(*)::BIGINT AS maritime_n_incidentes,
       max(severidad)::INTEGER AS maritime_severidad_max,
       coalesce(sum(severidad), 0)::BIGINT AS maritime_severidad_sum,
       count(*) FILTER (WHERE region = 'hormuz')::BIGINT AS maritime_n_hormuz,
       count(*) FILTER (WHERE tipo IN ('missile_attack', 'drone_attack', 'airstrike', 'seizure'))::BIGINT
         AS maritime_n_ataques_directos
FROM incidents WHERE fecha IS NOT NULL GROUP BY fecha
