"""Data sources and sinks: input tables, date partitions, stored tables and the topic."""
