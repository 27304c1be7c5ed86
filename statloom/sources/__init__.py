"""Readers for CSV files, Excel workbooks, shapefiles, SQL databases and directories of named tables."""
