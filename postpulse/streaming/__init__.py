"""Structured Streaming versions of the jobs that run as data arrives."""
