-- uses: cleaned_history
SELECT user_id, event_type, count(*) AS n_events, avg(event_payload) AS avg_payload FROM cleaned_history GROUP BY ALL
