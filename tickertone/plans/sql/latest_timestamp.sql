-- uses: dated_store
SELECT max(published_time) AS anchor_time FROM dated_store
