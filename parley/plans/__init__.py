"""Jobs: each reads a corpus folder and runs one analysis end to end."""
