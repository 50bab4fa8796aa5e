SELECT DISTINCT *, event_time::DATE AS date FROM ad_events
