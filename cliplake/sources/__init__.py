"""Readers and writers for table folders, the table store, landed files, workbooks and databases."""
