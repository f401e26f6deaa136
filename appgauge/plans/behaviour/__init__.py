"""User behaviour analysis: sessions, the feed-to-messenger funnel and view-to-like attribution."""
