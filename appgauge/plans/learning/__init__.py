"""Machine learning jobs. Each saves its model or result, plus a `quality` table of metrics on held-out data."""
