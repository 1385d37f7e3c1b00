"""Ratings, forecasts and other models fitted to the feed data."""
