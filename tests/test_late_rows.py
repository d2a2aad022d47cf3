"""Late rows in deliveries, on a few made-up CSV lines."""

from starload.sources import fs
from starload.streaming.late_rows import late_rows_stream, reported_late_rows
from tests.compare import assert_same_rows, rows_of_spark


def line(date_id, athlete, weight, team, noc):
    return f"{date_id},1,8,2016,{athlete},Ann Made-Up,F,25,170,{weight},{team},{noc},2016 Summer,Summer,Host,Judo,Judo Open,NA"


# Delivery day -> lines. Day 3 brings two late rows of athlete 1: one equal to
# what is stored but for its day, one with another weight.
DELIVERIES = {
    1: [line("DT00001", 1, 60, "Northland", "NTL"), line("DT00001", 2, "NA", "Southland", "STL")],
    2: [line("DT00004", 1, 62, "Northland", "NTL"), line("DT00001", 1, 61, "Northland", "NTL")],
    3: [line("DT00002", 1, 62, "Northland", "NTL"), line("DT00003", 1, 63, "Northland", "NTX"),
        line("DT00001", 2, "NA", "Southland", "STL"), line("NA", 1, 50, "Northland", "NTL")],
}
EXPECTED = [
    (3, "athlete", "1", "DT00004", 2, 1),
    (3, "country", "Northland", "DT00004", 2, 1),
    (3, "event", "Judo Open", "DT00004", 3, 0),
]


def land(spark, landing, days):
    rows = [(f"feed/entries_day{day:04d}.csv", number, text)
            for day in days for number, text in enumerate(["header", *DELIVERIES[day]], start=1)]
    rows.append(("feed/undated.csv", 2, line("DT00000", 1, 1, "Northland", "NTL")))
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{landing}/arrival={days[0]}")


def test_late_rows_are_reported_however_the_days_arrive(spark, work_dir):
    for name, triggers in {"daily": [[1], [2], [3]], "after a stop": [[1], [2, 3]], "at once": [[1, 2, 3]]}.items():
        root = f"{work_dir}/{name.replace(' ', '-')}"
        for days in triggers:
            land(spark, f"{root}/landing", days)
            late_rows_stream(spark, f"{root}/landing/*", f"{root}/checkpoint", f"{root}/out", snapshot_every=2)
        assert fs.exists(spark, f"{root}/out/athlete/snapshots/batch=0000000001") == (len(triggers) > 1)
        assert_same_rows(rows_of_spark(reported_late_rows(spark, f"{root}/out")), EXPECTED)
