"""Data sources and sinks: table folders, versioned stores and semicolon-delimited files."""
