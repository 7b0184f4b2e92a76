"""Readers for the raw sales sources and sinks for the tables the jobs write."""
