-- Conflict event types by frequency, one row per event id.
WITH ce AS (SELECT DISTINCT ON (event_id_cnty) event_id_cnty, event_type FROM conflict_events)
SELECT event_type, count(*)::BIGINT AS n,
       row_number() OVER (ORDER BY count(*) DESC, event_type)::INTEGER AS rank
FROM ce WHERE event_type IS NOT NULL GROUP BY event_type
