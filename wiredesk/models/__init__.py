"""Machine learning jobs for headlines: categories, tone, topics, named entities and forecasts."""
