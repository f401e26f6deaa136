"""Writers for result tables, text exports and the outbox. All of them are safe to retry."""
