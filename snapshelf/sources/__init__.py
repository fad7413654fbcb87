"""Readers for catalog, content, log and notification tables."""
