"""Readers for the queue feed, JSON-lines exports and stored metric tables."""
