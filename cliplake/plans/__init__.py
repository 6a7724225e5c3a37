"""Views over named tables, and batch jobs that read, update and publish stored tables."""
