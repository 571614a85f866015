"""Readers of the input tables and the message feed, and the sinks that write results."""
