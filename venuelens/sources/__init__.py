"""Table readers, landed-page parsing, the paged fetch and table sinks."""
