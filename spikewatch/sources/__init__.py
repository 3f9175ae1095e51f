"""Data sources and sinks: input tables, settings, user SQL and the warehouse."""
