"""Domain jobs: each composes general operators into one review table or audit."""

from reclaim.plans.context import Review

__all__ = ["Review"]
