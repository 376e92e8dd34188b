-- Violent conflict event types per day.
WITH ce AS (SELECT DISTINCT ON (event_id_cnty) event_id_cnty, event_date, event_type FROM conflict_events)
SELECT event_date,
       count(*) FILTER (WHERE event_type = 'Battles')::BIGINT AS battles,
       count(*) FILTER (WHERE event_type = 'Explosions/Remote violence')::BIGINT AS explosions,
       count(*) FILTER (WHERE event_type = 'Violence against civilians')::BIGINT AS violence_civilians
FROM ce WHERE event_type IN ('Battles', 'Explosions/Remote violence', 'Violence against civilians')
GROUP BY event_date
