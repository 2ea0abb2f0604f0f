-- uses: topic_events as batch_input, stored_batch_results
SELECT * FROM stored_batch_results
