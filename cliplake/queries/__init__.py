"""Every report and job, exposed as a function that takes a session and a table folder and returns a DataFrame.

The folder contains ``<table>.parquet`` files or a stored warehouse. These functions are the quickest way to run an
ad hoc query or dry-run a job: jobs run against a scratch store initialized from the folder's tables, so the folder
itself is never modified. Each module has a ``<module>_sql`` counterpart that computes the same results in DuckDB
SQL, and the tests compare the two.
"""
