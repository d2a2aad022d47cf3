"""A small hand-made source table (invented rows) and helpers to load it."""

from __future__ import annotations

from starload.plans.model import SOURCE_DDL

# (arrival, Date_ID, id, height, weight, team, noc, event, medal); every
# other column is constant per key. Names and places are made up.
ROWS = [
    (1, "DT00001", 1, 200, 80, "Northland", "NTL", "Rowing Pairs, Open", "Gold"),
    (1, "DT00001", 2, None, 70, "Northland-1", "NTL", "Rowing Pairs, Open", None),
    (1, "DT00002", 1, 200, 80, "Northland", "NTL", "Rowing Singles", "Silver"),
    (2, "DT00003", 1, 200, 100, "Northland", "NTL", "Rowing Singles", None),
    (2, "DT00003", 3, 0, 60, "Southland", "STL", "Judo Open", "Bronze"),
    (2, "DT00002", 4, 180, 75, "Southland", "STL", "Judo Open", "Gold"),
]


def source_row(date_id, athlete, height, weight, team, noc, event, medal, **extra):
    day = int(date_id[2:]) + 10 if date_id else None
    row = {"Date_ID": date_id, "Day": day, "Month": 8, "Year": 2016, "id": athlete,
           "name": f"Athlete {athlete}", "sex": "F", "age": 25, "height": height,
           "weight": weight, "team": team, "noc": noc, "games": "2016 Summer",
           "season": "Summer", "city": "Host", "sport": event.split()[0] if event else None,
           "event": event, "medal": medal}
    row.update(extra)
    return row


def frame(spark, rows):
    cols = [c.split()[0] for c in SOURCE_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SOURCE_DDL)


def arrivals(spark, upto: int):
    return frame(spark, [source_row(*r[1:]) for r in ROWS if r[0] <= upto])
