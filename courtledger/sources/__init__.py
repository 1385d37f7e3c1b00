"""Readers for the three stages of the feed: API responses, landing files and typed tables."""
