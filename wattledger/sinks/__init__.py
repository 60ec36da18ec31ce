"""Output sinks: stored tables, CSV snapshots, JSON documents and request outboxes."""
