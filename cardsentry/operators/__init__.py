"""Alarm rules, profile roll-ups, matching and monitoring views as DataFrame operators."""
