"""Readers for the archive, readings table, live payloads, station catalog and model registry."""
