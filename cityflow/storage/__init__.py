"""Storage for job outputs: tables, exports and reports on any Hadoop-compatible file system."""
