"""Messenger analytics: contacts, replies and the conversation graph."""
