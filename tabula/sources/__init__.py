"""Sources: reading export files as lines, loading them under a schema, and scanning their schema."""
