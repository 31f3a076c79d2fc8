"""Small hand-built tables for golden cases: every column of the declared
schema, with defaults for the ones a case does not set.  All rows are made
up for the tests."""

from __future__ import annotations

import datetime as dt

from pitwall.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    defaults = {
        "series": "Test Series", "season": 2024, "round": 1, "session": "Q",
        "received_at": T0, "published_at": T0, "team": "Team A", "driver_number": 1,
        "status": "Finished", "event_date": dt.date(2024, 3, 10), "event_name": "North Grand Prix",
        "official_name": "NORTH GRAND PRIX", "location": "Northtown", "session_names": ["Q", "R"],
        "given_name": "Alex", "family_name": "Sample", "lap_number": 1,
    }
    full = [tuple(r.get(f.name, defaults.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)
