"""The video-on-demand pipeline: database dumps, snapshots, recovery and viewing reports."""
