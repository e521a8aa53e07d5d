"""Partition reports for a data lake, computed from catalog metadata without scanning table data.

A catalog listing has the columns table_name and partition_spec. A feed list has source_table and
target_table, with one row per source-to-target dependency.
"""
