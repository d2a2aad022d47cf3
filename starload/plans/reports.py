"""Reports over the source entries: the silver reports and medal analytics.

Every function takes the source entries (the 18 source columns) and returns
a DataFrame. Grouped counts rely on partial (map-side) aggregation, so a
team label holding a large share of the rows never reaches one task as raw
rows. The ``*_SQL`` constants state the same results as DuckDB SQL over views
named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import best_medal, bmi, medal_colour
from starload.operators.aggregates import (count_by_group, count_distinct_by_group,
                                           sort_by_aggregate, top_k)


def top_medal_countries(entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` team labels (shown as country) with the most non-null medal
    values, ties broken by label, NULL last. Counts every row, as the silver
    report does: 'NA', case variants and repeated rows all count."""
    counts = count_by_group(entries, F.col("team").alias("country"), "medal", "total_medals")
    return top_k(counts, "total_medals", k, "country")


TOP_MEDAL_COUNTRIES_SQL = """
SELECT team AS country, count(medal) AS total_medals
FROM entry_rows GROUP BY team
ORDER BY total_medals DESC, country ASC NULLS LAST LIMIT 10
"""


def events_per_sport(entries: DataFrame) -> DataFrame:
    """Distinct event texts per sport (NULL sport is one group), most first."""
    counts = count_distinct_by_group(entries, "sport", "event", "total_events")
    return sort_by_aggregate(counts, "total_events", "sport")


EVENTS_PER_SPORT_SQL = """
SELECT sport, count(DISTINCT event) AS total_events FROM entry_rows GROUP BY sport
"""


def daily_entry_counts(entries: DataFrame) -> DataFrame:
    """Per competition day: rows, distinct athletes and rows with a medal."""
    return (entries.where(F.col("Date_ID").isNotNull()).groupBy("Date_ID")
            .agg(F.count(F.lit(1)).alias("entry_count"),
                 F.count_distinct("id").alias("athletes"),
                 F.count(medal_colour("medal")).alias("medal_rows")))


DAILY_ENTRY_COUNTS_SQL = """
SELECT Date_ID, count(*) AS entry_count, count(DISTINCT id) AS athletes,
       count(*) FILTER (WHERE lower(trim(medal)) IN ('gold', 'silver', 'bronze')) AS medal_rows
FROM entry_rows WHERE Date_ID IS NOT NULL GROUP BY Date_ID
"""


def medal_value_profile(entries: DataFrame) -> DataFrame:
    """Every raw medal text with its row count and the medal it stands for."""
    return (entries.groupBy("medal").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("normalized", medal_colour("medal")))


MEDAL_VALUE_PROFILE_SQL = """
SELECT medal, count(*) AS row_count,
       CASE lower(trim(medal)) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver'
            WHEN 'bronze' THEN 'Bronze' END AS normalized
FROM entry_rows GROUP BY medal
"""


def multi_team_athletes(entries: DataFrame) -> DataFrame:
    """Athletes entered under several team labels at the same games."""
    labels = (entries.where(F.col("id").isNotNull() & F.col("games").isNotNull()
                            & F.col("team").isNotNull())
              .select("id", "games", "team").distinct()
              .groupBy("id", "games")
              .agg(F.array_sort(F.collect_list("team")).alias("labels")))
    return labels.where(F.size("labels") > 1)


MULTI_TEAM_ATHLETES_SQL = """
SELECT id, games, list_sort(list(DISTINCT team)) AS labels
FROM entry_rows WHERE id IS NOT NULL AND games IS NOT NULL AND team IS NOT NULL
GROUP BY id, games HAVING count(DISTINCT team) > 1
"""


def team_entry_share(entries: DataFrame) -> DataFrame:
    """Each team label's rows and its share of all rows."""
    counts = entries.groupBy(F.col("team").alias("country")).agg(
        F.count(F.lit(1)).alias("entry_count"))
    total = entries.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("entry_count") / total)


TEAM_ENTRY_SHARE_SQL = """
SELECT team AS country, count(*) AS entry_count,
       count(*) / (SELECT count(*) FROM entry_rows) AS share
FROM entry_rows GROUP BY team
"""


def event_podium(entries: DataFrame) -> DataFrame:
    """Per (games, event): sorted distinct ids holding gold, silver, bronze."""
    medals = (entries.where(F.col("id").isNotNull() & F.col("games").isNotNull()
                            & F.col("event").isNotNull())
              .select("games", "event", "id", medal_colour("medal").alias("colour"))
              .where(F.col("colour").isNotNull()).distinct())

    def ids(colour: str):
        return F.array_sort(F.collect_list(F.when(F.col("colour") == colour, F.col("id"))))

    return medals.groupBy("games", "event").agg(
        ids("Gold").alias("gold_ids"), ids("Silver").alias("silver_ids"),
        ids("Bronze").alias("bronze_ids"))


EVENT_PODIUM_SQL = """
WITH m AS (
  SELECT DISTINCT games, event, id,
         CASE lower(trim(medal)) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver'
              WHEN 'bronze' THEN 'Bronze' END AS colour
  FROM entry_rows WHERE id IS NOT NULL AND games IS NOT NULL AND event IS NOT NULL)
SELECT games, event,
       coalesce(list_sort(list(id) FILTER (WHERE colour = 'Gold')), []) AS gold_ids,
       coalesce(list_sort(list(id) FILTER (WHERE colour = 'Silver')), []) AS silver_ids,
       coalesce(list_sort(list(id) FILTER (WHERE colour = 'Bronze')), []) AS bronze_ids
FROM m WHERE colour IS NOT NULL GROUP BY games, event
"""


def top_teams_per_games(entries: DataFrame, k: int = 3) -> DataFrame:
    """Per games, the ``k`` labels with the most medal rows over distinct rows."""
    counts = (entries.distinct()
              .where(F.col("games").isNotNull() & F.col("team").isNotNull())
              .where(medal_colour("medal").isNotNull())
              .groupBy("games", F.col("team").alias("country"))
              .agg(F.count(F.lit(1)).alias("medal_rows")))
    order = Window.partitionBy("games").orderBy(F.desc("medal_rows"), F.asc("country"))
    return (counts.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= k)
            .select("games", F.col("place").cast("int").alias("place"), "country",
                    "medal_rows"))


TOP_TEAMS_PER_GAMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM entry_rows),
c AS (SELECT games, team AS country, count(*) AS medal_rows FROM d
      WHERE games IS NOT NULL AND team IS NOT NULL
        AND lower(trim(medal)) IN ('gold', 'silver', 'bronze')
      GROUP BY games, team),
r AS (SELECT *, row_number() OVER (PARTITION BY games ORDER BY medal_rows DESC, country) AS place FROM c)
SELECT games, CAST(place AS INTEGER) AS place, country, medal_rows FROM r WHERE place <= 3
"""


def first_appearance(entries: DataFrame) -> DataFrame:
    """Per athlete: first and last competition day and games entered."""
    return (entries.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min("Date_ID").alias("first_date_id"),
                 F.max("Date_ID").alias("last_date_id"),
                 F.count_distinct("games").alias("games_count")))


FIRST_APPEARANCE_SQL = """
SELECT id, min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id,
       count(DISTINCT games) AS games_count
FROM entry_rows WHERE id IS NOT NULL GROUP BY id
"""


def entry_grains(entries: DataFrame) -> DataFrame:
    """One row per entry (id, Date_ID, event, team) with non-null Date_ID,
    NULLs grouping together, with the medal the entry resolves to and its
    row count."""
    return (entries.where(F.col("Date_ID").isNotNull())
            .groupBy("id", "Date_ID", "event", "team")
            .agg(best_medal("medal").alias("medal"),
                 F.count(F.lit(1)).alias("row_count")))


def _colour_counts(grains: DataFrame, *keys) -> DataFrame:
    coloured = grains.withColumn("_colour", medal_colour("medal"))
    colour = F.col("_colour")
    counted = coloured.where(colour.isNotNull()).groupBy(*keys).agg(
        F.count(F.when(colour == "Gold", 1)).alias("gold"),
        F.count(F.when(colour == "Silver", 1)).alias("silver"),
        F.count(F.when(colour == "Bronze", 1)).alias("bronze"))
    return counted.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))


def medal_table(entries: DataFrame) -> DataFrame:
    """Labels ranked by gold, then silver, then bronze entries (each entry once)."""
    grains = entry_grains(entries).where(F.col("team").isNotNull())
    table = _colour_counts(grains, F.col("team").alias("country"))
    # One row per label, so this window sorts labels, not source rows.
    order = Window.orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return table.withColumn("medal_rank", F.rank().over(order).cast("int"))


_GRAINS_SQL = """
WITH g AS (
  SELECT id, Date_ID, event, team,
         CASE WHEN bool_or(medal = 'Gold') THEN 'Gold'
              WHEN bool_or(medal = 'Silver') THEN 'Silver'
              WHEN bool_or(medal = 'Bronze') THEN 'Bronze'
              ELSE min(medal) END AS medal,
         count(*) AS row_count
  FROM entry_rows WHERE Date_ID IS NOT NULL GROUP BY id, Date_ID, event, team),
c AS (SELECT *, CASE lower(trim(medal)) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver'
                     WHEN 'bronze' THEN 'Bronze' END AS colour FROM g)
"""

MEDAL_TABLE_SQL = _GRAINS_SQL + """,
t AS (SELECT team AS country, count(*) FILTER (WHERE colour = 'Gold') AS gold,
             count(*) FILTER (WHERE colour = 'Silver') AS silver,
             count(*) FILTER (WHERE colour = 'Bronze') AS bronze
      FROM c WHERE colour IS NOT NULL AND team IS NOT NULL GROUP BY team)
SELECT country, gold, silver, bronze, gold + silver + bronze AS total,
       CAST(rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS medal_rank
FROM t
"""


def athlete_medal_totals(entries: DataFrame) -> DataFrame:
    """Per athlete, gold, silver and bronze entries over all games."""
    grains = entry_grains(entries).where(F.col("id").isNotNull())
    return _colour_counts(grains, "id")


ATHLETE_MEDAL_TOTALS_SQL = _GRAINS_SQL + """
SELECT id, count(*) FILTER (WHERE colour = 'Gold') AS gold,
       count(*) FILTER (WHERE colour = 'Silver') AS silver,
       count(*) FILTER (WHERE colour = 'Bronze') AS bronze, count(*) AS total
FROM c WHERE colour IS NOT NULL AND id IS NOT NULL GROUP BY id
"""


def fact_grain_conflicts(entries: DataFrame) -> DataFrame:
    """Grains shared by several rows: row count, distinct medal values
    (NULL counting as one) and the medal the load chooses."""
    grains = (entries.where(F.col("Date_ID").isNotNull())
              .groupBy("id", "Date_ID", "event", "team")
              .agg(F.count(F.lit(1)).alias("row_count"),
                   (F.count_distinct("medal")
                    + F.max(F.col("medal").isNull().cast("int"))).alias("medal_values"),
                   best_medal("medal").alias("chosen_medal")))
    return grains.where(F.col("row_count") > 1).select(
        "id", "Date_ID", "event", F.col("team").alias("country"), "row_count",
        F.col("medal_values").cast("bigint").alias("medal_values"), "chosen_medal")


FACT_GRAIN_CONFLICTS_SQL = """
SELECT id, Date_ID, event, team AS country, count(*) AS row_count,
       count(DISTINCT medal) + max(CASE WHEN medal IS NULL THEN 1 ELSE 0 END) AS medal_values,
       CASE WHEN bool_or(medal = 'Gold') THEN 'Gold'
            WHEN bool_or(medal = 'Silver') THEN 'Silver'
            WHEN bool_or(medal = 'Bronze') THEN 'Bronze'
            ELSE min(medal) END AS chosen_medal
FROM entry_rows WHERE Date_ID IS NOT NULL
GROUP BY id, Date_ID, event, team HAVING count(*) > 1
"""


def medals_by_sport_year(entries: DataFrame) -> DataFrame:
    """Medal rows per (Year, sport) over distinct rows, by colour."""
    coloured = entries.distinct().withColumn("_colour", medal_colour("medal"))
    colour = F.col("_colour")
    return (coloured.where(colour.isNotNull()).groupBy("Year", "sport")
            .agg(F.count(F.when(colour == "Gold", 1)).alias("gold"),
                 F.count(F.when(colour == "Silver", 1)).alias("silver"),
                 F.count(F.when(colour == "Bronze", 1)).alias("bronze")))


MEDALS_BY_SPORT_YEAR_SQL = """
WITH d AS (SELECT DISTINCT * FROM entry_rows),
c AS (SELECT Year, sport, CASE lower(trim(medal)) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver'
                          WHEN 'bronze' THEN 'Bronze' END AS colour FROM d)
SELECT Year, sport, count(*) FILTER (WHERE colour = 'Gold') AS gold,
       count(*) FILTER (WHERE colour = 'Silver') AS silver,
       count(*) FILTER (WHERE colour = 'Bronze') AS bronze
FROM c WHERE colour IS NOT NULL GROUP BY Year, sport
"""


def team_roster_size(entries: DataFrame) -> DataFrame:
    """Distinct athletes each label sent to each games."""
    return (entries.groupBy("games", F.col("team").alias("country"))
            .agg(F.count_distinct("id").alias("athletes")))


TEAM_ROSTER_SIZE_SQL = """
SELECT games, team AS country, count(DISTINCT id) AS athletes FROM entry_rows GROUP BY games, team
"""


def bmi_by_sport_sex(entries: DataFrame) -> DataFrame:
    """Average BMI of entries per (sport, sex), over rows where it is defined."""
    value = bmi("weight", "height")
    return entries.groupBy("sport", "sex").agg(
        F.count(value).alias("rows_with_bmi"), F.avg(value).alias("avg_bmi"))


BMI_BY_SPORT_SEX_SQL = """
SELECT sport, sex,
       count(CASE WHEN height <> 0 THEN weight / ((height / 100) * (height / 100)) END) AS rows_with_bmi,
       avg(CASE WHEN height <> 0 THEN weight / ((height / 100) * (height / 100)) END) AS avg_bmi
FROM entry_rows GROUP BY sport, sex
"""


def event_field_size(entries: DataFrame) -> DataFrame:
    """Distinct athletes and team labels per (games, event)."""
    return entries.groupBy("games", "event").agg(
        F.count_distinct("id").alias("athletes"), F.count_distinct("team").alias("teams"))


EVENT_FIELD_SIZE_SQL = """
SELECT games, event, count(DISTINCT id) AS athletes, count(DISTINCT team) AS teams
FROM entry_rows GROUP BY games, event
"""


def noc_team_labels(entries: DataFrame) -> DataFrame:
    """The distinct team labels sharing each nation code."""
    pairs = entries.where(F.col("noc").isNotNull()).select("noc", "team").distinct()
    return (pairs.groupBy("noc")
            .agg(F.array_sort(F.collect_list("team")).alias("labels"))
            .withColumn("label_count", F.size("labels").cast("bigint")))


NOC_TEAM_LABELS_SQL = """
SELECT noc, coalesce(list_sort(list(DISTINCT team) FILTER (WHERE team IS NOT NULL)), []) AS labels,
       count(DISTINCT team) AS label_count
FROM entry_rows WHERE noc IS NOT NULL GROUP BY noc
"""


def team_noc_conflicts(entries: DataFrame) -> DataFrame:
    """Team labels entered under more than one nation code."""
    per_label = entries.where(F.col("team").isNotNull()).groupBy(
        F.col("team").alias("country")).agg(
        F.array_sort(F.collect_set("noc")).alias("nocs"),
        F.count(F.lit(1)).alias("row_count"))
    return per_label.where(F.size("nocs") > 1).select("country", "nocs", "row_count")


TEAM_NOC_CONFLICTS_SQL = """
SELECT team AS country, list_sort(list(DISTINCT noc) FILTER (WHERE noc IS NOT NULL)) AS nocs,
       count(*) AS row_count
FROM entry_rows WHERE team IS NOT NULL GROUP BY team HAVING count(DISTINCT noc) > 1
"""
