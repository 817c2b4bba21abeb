"""Whole jobs (extract, transform, publish, star schema, quality) and runnable queries."""
