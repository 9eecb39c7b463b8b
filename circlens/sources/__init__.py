"""Reading extracts and writing results.

* ``tables``   declared-schema readers for the extracts and the ingested log
* ``sheets``   user-maintained lists and ledgers (CSV) and mailbox exports (JSON)
* ``jdbc``     range-partitioned reads of database views, typed to the schemas
* ``sinks``    snapshots, versions and ordered report writes
* ``storage``  the shared folder for checkpoints and run outputs
"""
