"""Readers and writers.

* ``tables`` - stored Parquet tables.
* ``csv_lines`` - CSV text held as lines, parsed by each file's own header.
* ``csv_records`` - records of plain or gzip CSV files, with line breaks in quoted cells.
* ``html_pages`` - listing-page links and page checks.
* ``sinks`` - CSV export in the default dialect.
* ``snapshots`` - release-partitioned tables that are replaced as a whole or not at all.
"""
