"""Preparing text for language-model training: filtering, deduplication, scoring, formatting and mixing."""
