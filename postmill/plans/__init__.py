"""Batch jobs: each reads its sources, applies the operators and writes its tables."""
