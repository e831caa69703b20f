"""Sinks for posts. Writes are safe to retry and never delete data from earlier runs."""
