"""Table definitions, source file readers, and the store that jobs write to."""
