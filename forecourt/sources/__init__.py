"""Data sources and sinks: declared tables, files, the versioned store, databases and HTTP."""
