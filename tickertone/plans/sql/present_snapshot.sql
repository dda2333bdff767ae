-- uses: dated_store
SELECT 0 AS as_of, * FROM dated_store
