"""Reading and writing files: raw tables, CSV, and folders on shared storage."""
