"""Manufacturing quality analytics over clean events, QC tests and batch headers."""
