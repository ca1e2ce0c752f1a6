"""I/O for input tables, topics, stores, snapshots and the model service."""
