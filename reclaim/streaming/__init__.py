"""Incremental upkeep of the last-contact tables as activity arrives."""

__all__ = []
