"""Output sinks: scratch space, versioned directories, catalog tables and named files."""
