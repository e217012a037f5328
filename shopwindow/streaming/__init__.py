"""Structured Streaming: the hourly counter and the jobs that keep its results."""
