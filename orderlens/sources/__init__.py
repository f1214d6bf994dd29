"""Readers for the landed exports and lookups, and writers for the clean table."""
