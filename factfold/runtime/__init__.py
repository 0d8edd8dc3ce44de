"""Filesystem and shared scratch space utilities used by operators and tables."""
