"""Readers for source files and stores for job outputs."""
