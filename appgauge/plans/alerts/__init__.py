"""Monitoring: six metrics at 15-minute granularity, their alerts, and tools for root cause analysis and tuning."""
