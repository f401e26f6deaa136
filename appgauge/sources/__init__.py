"""Readers for the event logs, text exports and databases."""
