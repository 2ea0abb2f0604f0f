-- uses: stored_stream_results
SELECT * FROM stored_stream_results
