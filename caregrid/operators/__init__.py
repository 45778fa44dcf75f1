"""Domain-agnostic DataFrame operations."""
