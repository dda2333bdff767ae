-- uses: dedup_by_article_key as earlier_store, added_articles, scored_merge
SELECT s.*, run_id FROM scored_merge s LEFT JOIN added_articles USING (news_id)
