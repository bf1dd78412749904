"""Readers and writers for the landed raw tables and the job tables."""
