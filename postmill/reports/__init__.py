"""Audit and analytics reports, implemented as DataFrame transformations."""
