"""Data sources: table directories, the video database, message logs and lake file listings."""
