"""Table schemas, snapshot reading and writing, and the desk event source."""
