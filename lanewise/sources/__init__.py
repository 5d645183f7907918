"""Data sources and sinks: source namespaces, databases and the reporting area."""
