"""Structured Streaming forms of the delay and live-tracking jobs."""
