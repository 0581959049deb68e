"""Integrity checks, cascades, derived summaries and marketplace command operators."""
