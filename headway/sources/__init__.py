"""Readers of the raw tables, decoders of messages and feeds, and stores."""
