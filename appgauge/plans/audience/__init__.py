"""Audience metrics: active users, retention, churn and activity distribution."""
