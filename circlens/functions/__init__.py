"""Column expressions shared by the reports.

* ``codes``  holdability, format thresholds, vendor families
* ``text``   cleaning identifiers and rendering letter text
* ``time``   zone-independent wall-clock arithmetic
* ``logs``   parsing and checking job-log messages
* ``bands``  category columns in place of report cell colours
"""
