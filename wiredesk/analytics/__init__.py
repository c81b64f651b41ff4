"""Dashboard metrics for publishing volume, trends and syndication."""
