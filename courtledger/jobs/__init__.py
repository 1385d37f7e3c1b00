"""Batch jobs that chain sources, plans and sinks. They are safe to rerun after an interruption."""
