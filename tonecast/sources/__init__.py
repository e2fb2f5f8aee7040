"""Readers of the landed tables and streams, and writers of the stores the jobs keep."""
