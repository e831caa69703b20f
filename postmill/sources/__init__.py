"""Data sources for posts: tables, connectors, topics and the landing folder."""
