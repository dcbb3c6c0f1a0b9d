"""Incremental and streaming runs that keep their progress across restarts."""
