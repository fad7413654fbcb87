"""Jobs: side-effecting plans over a snapshot store, and table-level jobs."""
