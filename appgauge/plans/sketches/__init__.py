"""Approximate metrics from mergeable sketches of bounded size."""
