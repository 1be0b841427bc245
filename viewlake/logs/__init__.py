"""Message log tracking: committed offsets, consumer lag, and missing or duplicate messages."""
