"""Landing-folder listing, per-type readers, and sinks for cleaned data and reports."""
