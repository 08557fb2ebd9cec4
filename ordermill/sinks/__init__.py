"""Writers: CSV and JSON Lines folders, workbooks, and ordered exports."""
