"""Daily and weekly reports, and their metrics over the full history."""
