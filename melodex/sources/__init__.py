"""Sources and sinks: stored tables, versioned snapshots, the landing zone, the warehouse."""
