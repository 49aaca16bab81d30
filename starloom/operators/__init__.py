"""Relational building blocks: event filters, song matching, per-key selection, reports."""
