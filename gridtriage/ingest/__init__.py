"""Ingest delivered CSV files into tables, parsing each file with its own header.

Deliveries arrive either as files in a folder (`files`) or as a landing zone of two tables: a file
listing (file_id, folder, file_name, modified_at) and the raw lines (file_id, line_no, line_text).
"""
