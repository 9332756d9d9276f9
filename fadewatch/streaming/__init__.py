"""Structured Streaming jobs over arriving bookings."""
