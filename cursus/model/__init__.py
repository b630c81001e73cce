"""Declarative data model: warehouse tables, feed layouts and keyword rules."""
