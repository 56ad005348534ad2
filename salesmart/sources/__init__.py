"""Export files and catalog tables: CSV, workbooks, JDBC and the store."""
