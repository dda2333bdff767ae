SELECT '' AS news_id, '' AS article_key, 0::DOUBLE AS sentiment_score, '' AS sentiment_label WHERE false
