"""Data quality checks for every stage of the feed, from raw responses to published results."""
