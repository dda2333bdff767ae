-- uses: empty_store as earlier_store, added_articles, scored_merge
SELECT s.*, run_id FROM scored_merge s JOIN added_articles USING (news_id)
