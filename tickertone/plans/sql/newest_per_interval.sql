-- uses: match_aliases, assign_intervals
SELECT ticker, interval_idx, article_id, published_time,
       row_number() OVER (PARTITION BY ticker, interval_idx ORDER BY published_time DESC, article_id)::INT
           AS newest_rank,
       count(*) OVER (PARTITION BY ticker, interval_idx) AS match_count
FROM match_aliases JOIN assign_intervals USING (article_id)
QUALIFY newest_rank <= 100
