"""The reports, one module per area.

Each report is a pure function of DataFrames; a ``<report>_query(spark,
data_dir)`` loader runs it over the extracts in a folder with default
parameters, and ``run_<job>`` functions write the results of scheduled jobs.
Expected-result SQL for DuckDB sits beside each report as a ``*_SQL`` constant.

* ``holds``       hold demand against supply, high holds, snapshots
* ``circulation`` traffic trends, heat maps, borrowing summaries, log audits
* ``transit``     copies stuck in transit and the branch lists
* ``collection``  enriched copy lists, weeding filters, flags and the check
* ``vendors``     order amounts, vendor totals and the budget ledger
* ``isbn``        catalogue tags, ISBN checks, duplicate ISBNs
* ``notices``     notice selection, grouping and letter text
* ``monitoring``  job-log parsing, checks and alerts
* ``ingest``      loading and typing raw extracts, view snapshots
"""
