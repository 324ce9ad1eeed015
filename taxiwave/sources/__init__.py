"""Sources and sinks: trip tables, topic dumps, start positions, result tables."""
