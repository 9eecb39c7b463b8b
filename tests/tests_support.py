"""A tiny made-up catalogue shared by several tests."""

from __future__ import annotations

from tables import codes, table


def small_catalogue(spark):
    """Three titles (Book, DVD, unknown format) with one copy each, plus the code table."""
    bibs = table(spark, "bibs", [
        {"bid": 1, "title": "First", "format": 1, "bibtype": 0, "acqtype": 0, "tags": []},
        {"bid": 2, "title": "Second", "format": 3, "bibtype": 0, "acqtype": 0, "tags": []},
        {"bid": 3, "title": "Third", "format": 99, "bibtype": 0, "acqtype": 0, "tags": []},
    ])
    copies = table(spark, "copies", [
        {"item": f"I{i}", "bid": i, "status": "S", "branch": 1, "owningbranch": 1, "location": 1, "media": 1,
         "circhistory": 0, "cumulativehistory": 0, "inhousecirc": 0, "editdate": "2020-01-01 00:00:00"}
        for i in (1, 2, 3)
    ])
    return bibs, copies, codes(spark)
