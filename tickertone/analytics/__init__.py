"""Analytics on the news store and the searches that populate it."""
