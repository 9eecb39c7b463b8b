"""DataFrame operators shared by the reports.

* ``dimensions``  lookups carved out of the code table
* ``rows``        de-duplication, latest rows per key, optional filters, row numbering
"""
