"""Structured Streaming: keep the readings table and its views current as live polls land."""
