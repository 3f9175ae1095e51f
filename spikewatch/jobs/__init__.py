"""Scheduler entry points. Each job runs operators and writes their output."""
