"""DuckDB statements of what the loads produce, over views named after the
tables (entry_rows, load_marks, gold_*). The test suite runs them next to
the Spark jobs; they restate the rules in plain SQL: batch above the
bookmark, latest-wins candidates, Type 1 upsert with dense new keys, one
fact row per grain with the medal order Gold, Silver, Bronze, other, NULL.
"""

from __future__ import annotations

from starload.plans.model import ATHLETE, COUNTRY, DATE, EVENT, DimensionSpec

_BOOKMARK_BATCH = """
  SELECT e.* FROM entry_rows e
  WHERE e.Date_ID IS NOT NULL
    AND ((SELECT max(last_load) FROM load_marks) IS NULL
         OR e.Date_ID > (SELECT max(last_load) FROM load_marks))"""

_ALL_ROWS_BATCH = """
  SELECT e.* FROM entry_rows e WHERE e.Date_ID IS NOT NULL"""

_BACKFILL_BATCH = """
  SELECT e.* FROM entry_rows e
  WHERE e.Date_ID IS NOT NULL AND e.Date_ID > 'DT00100'
    AND e.Date_ID <= (SELECT max(last_load) FROM load_marks)"""

_PRIOR = {"athlete": "gold_athletes", "country": "gold_teams", "event": "gold_events",
          "date": "gold_dates"}
_SOURCE_OF = {"country": "team"}

_MEDAL_CHOICE = """CASE WHEN bool_or(medal = 'Gold') THEN 'Gold'
              WHEN bool_or(medal = 'Silver') THEN 'Silver'
              WHEN bool_or(medal = 'Bronze') THEN 'Bronze'
              ELSE min(medal) END"""


def _src(column: str) -> str:
    return _SOURCE_OF.get(column, column)


def _dimension_ctes(spec: DimensionSpec, prior: str | None) -> str:
    """CTEs ``{name}_cand`` and ``{name}_dim`` (the dimension after upsert)."""
    n, bk, sk = spec.name, spec.stored_key, spec.surrogate_key
    attrs = [(_src(src), dst) for src, dst in spec.attributes]
    order = ", ".join([f"{_src(spec.order_by)} DESC NULLS LAST"]
                      + [f"{s} DESC NULLS LAST" for s, _ in attrs])
    pick = ", ".join(f"{s} AS {d}" for s, d in attrs)
    bmi = (", CASE WHEN height <> 0 THEN weight / ((height / 100) * (height / 100)) END AS BMI"
           if spec.with_bmi else "")
    cand = (f"{n}_cand AS (SELECT {bk}, {', '.join(d for _, d in attrs)}{bmi} FROM ("
            f"SELECT {_src(bk)} AS {bk}, {pick}, row_number() OVER (PARTITION BY {_src(bk)} "
            f"ORDER BY {order}) AS rn FROM batch WHERE {_src(bk)} IS NOT NULL) WHERE rn = 1)")
    values = [d for _, d in attrs] + (["BMI"] if spec.with_bmi else [])
    if prior is None:
        return (f"{cand},\n{n}_dim AS (SELECT {bk}, {', '.join(values)}, "
                f"CAST(row_number() OVER (ORDER BY {bk}) AS BIGINT) AS {sk} FROM {n}_cand)")
    kept = ", ".join(f"CASE WHEN c.{bk} IS NOT NULL THEN c.{v} ELSE g.{v} END AS {v}"
                     for v in values)
    return (f"{cand},\n"
            f"{n}_dim AS (\n"
            f"  SELECT g.{bk}, {kept}, g.{sk} FROM {prior} g LEFT JOIN {n}_cand c ON g.{bk} = c.{bk}\n"
            f"  UNION ALL\n"
            f"  SELECT c.{bk}, {', '.join('c.' + v for v in values)},\n"
            f"         CAST((SELECT coalesce(max({sk}), 0) FROM {prior}) "
            f"+ row_number() OVER (ORDER BY c.{bk}) AS BIGINT) AS {sk}\n"
            f"  FROM {n}_cand c WHERE c.{bk} NOT IN "
            f"(SELECT {bk} FROM {prior} WHERE {bk} IS NOT NULL))")


def _star_ctes(batch_sql: str, with_prior: bool) -> str:
    parts = [f"batch AS ({batch_sql})"]
    for spec in (ATHLETE, COUNTRY, EVENT, DATE):
        parts.append(_dimension_ctes(spec, _PRIOR[spec.name] if with_prior else None))
    lookups = []
    for spec in (ATHLETE, DATE, EVENT, COUNTRY):
        lookups.append(f"{spec.name}_lk AS (SELECT {spec.stored_key} AS bk, min({spec.surrogate_key}) "
                       f"AS sk FROM {spec.name}_dim WHERE {spec.stored_key} IS NOT NULL GROUP BY 1)")
        lookups.append(f"{spec.name}_rev AS (SELECT {spec.surrogate_key} AS sk, min({spec.stored_key}) "
                       f"AS bk FROM {spec.name}_dim WHERE {spec.surrogate_key} IS NOT NULL GROUP BY 1)")
    parts.extend(lookups)
    parts.append(
        "resolved AS (SELECT b.medal, a.sk AS dim_athlete_key, d.sk AS dim_date_key, "
        "v.sk AS dim_event_key, c.sk AS dim_country_key FROM batch b "
        "LEFT JOIN athlete_lk a ON b.id = a.bk LEFT JOIN date_lk d ON b.Date_ID = d.bk "
        "LEFT JOIN event_lk v ON b.event = v.bk LEFT JOIN country_lk c ON b.team = c.bk)")
    parts.append(
        f"grains AS (SELECT {_MEDAL_CHOICE} AS medal, dim_athlete_key, dim_date_key, "
        "dim_event_key, dim_country_key FROM resolved GROUP BY ALL)")
    kept = ("SELECT f.* FROM gold_results f WHERE NOT EXISTS (SELECT 1 FROM grains g WHERE "
            "g.dim_athlete_key IS NOT DISTINCT FROM f.dim_athlete_key AND "
            "g.dim_date_key IS NOT DISTINCT FROM f.dim_date_key AND "
            "g.dim_event_key IS NOT DISTINCT FROM f.dim_event_key AND "
            "g.dim_country_key IS NOT DISTINCT FROM f.dim_country_key)\n  UNION ALL\n  "
            if with_prior else "")
    parts.append(f"fact AS (\n  {kept}SELECT medal, dim_athlete_key, dim_date_key, "
                 "dim_event_key, dim_country_key FROM grains)")
    return "WITH " + ",\n".join(parts) + "\n"


_BUSINESS_TERMS = """SELECT a.bk AS id, d.bk AS Date_ID, v.bk AS event, c.bk AS country, f.medal
FROM fact f LEFT JOIN athlete_rev a ON f.dim_athlete_key = a.sk
LEFT JOIN date_rev d ON f.dim_date_key = d.sk LEFT JOIN event_rev v ON f.dim_event_key = v.sk
LEFT JOIN country_rev c ON f.dim_country_key = c.sk
"""

INCREMENTAL_EXTRACT_SQL = _BOOKMARK_BATCH

SILVER_BUILD_SQL = f"""
SELECT Date_ID, Day, Month, Year, id, name, sex, age, height, weight, team AS country, noc,
       games, season, city, sport, event, medal,
       CASE WHEN height <> 0 THEN weight / ((height / 100) * (height / 100)) END AS BMI
FROM ({_BOOKMARK_BATCH})
"""

SILVER_REBUILD_SQL = SILVER_BUILD_SQL.replace(_BOOKMARK_BATCH, _ALL_ROWS_BATCH)

DIM_ATHLETE_LOAD_SQL = _star_ctes(_BOOKMARK_BATCH, True) + "SELECT * FROM athlete_dim"
DIM_COUNTRY_LOAD_SQL = _star_ctes(_BOOKMARK_BATCH, True) + "SELECT * FROM country_dim"
DIM_EVENT_LOAD_SQL = _star_ctes(_BOOKMARK_BATCH, True) + "SELECT * FROM event_dim"
DIM_DATE_LOAD_SQL = _star_ctes(_BOOKMARK_BATCH, True) + "SELECT * FROM date_dim"
FIRST_LOAD_ATHLETES_SQL = _star_ctes(_ALL_ROWS_BATCH, False) + "SELECT * FROM athlete_dim"
FACT_LOAD_SQL = _star_ctes(_BOOKMARK_BATCH, True) + "SELECT * FROM fact"
INCREMENTAL_LOAD_SQL = _star_ctes(_BOOKMARK_BATCH, True) + _BUSINESS_TERMS
FIRST_LOAD_SQL = _star_ctes(_ALL_ROWS_BATCH, False) + _BUSINESS_TERMS
BACKFILL_RANGE_SQL = _star_ctes(_BACKFILL_BATCH, True) + _BUSINESS_TERMS

BOOKMARK_ADVANCE_SQL = f"""
WITH b AS ({_BOOKMARK_BATCH})
SELECT (SELECT max(last_load) FROM load_marks) AS previous_load,
       CASE WHEN (SELECT count(*) FROM b) > 0 THEN (SELECT max(Date_ID) FROM entry_rows)
            ELSE (SELECT max(last_load) FROM load_marks) END AS last_load,
       (SELECT count(*) FROM b) AS batch_rows
"""


def _audit_row(spec: DimensionSpec) -> str:
    n, sk = spec.name, spec.surrogate_key
    prior = _PRIOR[n]
    return (f"SELECT '{n}' AS dimension, (SELECT count(*) FROM {n}_dim) AS members, "
            f"(SELECT count(*) FROM {n}_dim WHERE {sk} > (SELECT coalesce(max({sk}), 0) FROM {prior})) AS new_members, "
            f"(SELECT min({sk}) FROM {n}_dim WHERE {sk} > (SELECT coalesce(max({sk}), 0) FROM {prior})) AS first_new_key, "
            f"(SELECT max({sk}) FROM {n}_dim WHERE {sk} > (SELECT coalesce(max({sk}), 0) FROM {prior})) AS last_new_key, "
            f"(SELECT count(*) FROM {prior}) AS kept_keys")


SURROGATE_KEY_AUDIT_SQL = _star_ctes(_BOOKMARK_BATCH, True) + "\nUNION ALL\n".join(
    _audit_row(s) for s in (ATHLETE, COUNTRY, EVENT, DATE))

INCREMENTAL_BATCH_SUMMARY_SQL = _star_ctes(_BOOKMARK_BATCH, True) + """
SELECT (SELECT max(last_load) FROM load_marks) AS lower_bound,
       (SELECT max(Date_ID) FROM entry_rows) AS upper_bound,
       (SELECT count(*) FROM batch) AS batch_rows,
       (SELECT count(DISTINCT id) FROM batch WHERE id NOT IN (SELECT id FROM gold_athletes WHERE id IS NOT NULL)) AS new_athletes,
       (SELECT count(DISTINCT team) FROM batch WHERE team NOT IN (SELECT country FROM gold_teams WHERE country IS NOT NULL)) AS new_teams,
       (SELECT count(DISTINCT event) FROM batch WHERE event NOT IN (SELECT event FROM gold_events WHERE event IS NOT NULL)) AS new_events,
       (SELECT count(DISTINCT Date_ID) FROM batch WHERE Date_ID NOT IN (SELECT Date_ID FROM gold_dates WHERE Date_ID IS NOT NULL)) AS new_dates,
       (SELECT count(*) FROM grains g WHERE NOT EXISTS (SELECT 1 FROM gold_results f WHERE
          g.dim_athlete_key IS NOT DISTINCT FROM f.dim_athlete_key AND g.dim_date_key IS NOT DISTINCT FROM f.dim_date_key AND
          g.dim_event_key IS NOT DISTINCT FROM f.dim_event_key AND g.dim_country_key IS NOT DISTINCT FROM f.dim_country_key)) AS new_grains,
       (SELECT count(*) FROM grains g WHERE EXISTS (SELECT 1 FROM gold_results f WHERE
          g.dim_athlete_key IS NOT DISTINCT FROM f.dim_athlete_key AND g.dim_date_key IS NOT DISTINCT FROM f.dim_date_key AND
          g.dim_event_key IS NOT DISTINCT FROM f.dim_event_key AND g.dim_country_key IS NOT DISTINCT FROM f.dim_country_key)) AS replaced_grains
"""

NULL_BUSINESS_KEY_ROWS_SQL = f"""
WITH b AS ({_BOOKMARK_BATCH})
SELECT 'athlete' AS dimension, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM b
UNION ALL SELECT 'country', count(*) FILTER (WHERE team IS NULL) FROM b
UNION ALL SELECT 'event', count(*) FILTER (WHERE event IS NULL) FROM b
"""

DAILY_CATCH_UP_SQL = f"""
WITH b AS ({_BOOKMARK_BATCH}),
days AS (SELECT Date_ID, count(*) AS batch_rows FROM b GROUP BY Date_ID),
firsts AS (SELECT id, min(Date_ID) AS first_day FROM b
           WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM gold_athletes WHERE id IS NOT NULL)
           GROUP BY id),
news AS (SELECT first_day AS Date_ID, count(*) AS new_athletes FROM firsts GROUP BY first_day),
grains AS (SELECT Date_ID, count(*) AS grains FROM (SELECT DISTINCT Date_ID, id, event, team FROM b)
           GROUP BY Date_ID)
SELECT CAST(row_number() OVER (ORDER BY d.Date_ID) AS INTEGER) AS run_no, d.Date_ID AS last_load,
       d.batch_rows, coalesce(n.new_athletes, 0) AS new_athletes, g.grains
FROM days d LEFT JOIN news n USING (Date_ID) LEFT JOIN grains g USING (Date_ID)
"""

_GOLD_LOOKUPS = """
a_lk AS (SELECT id AS bk, min(dim_athlete_key) AS sk FROM gold_athletes WHERE id IS NOT NULL GROUP BY 1),
d_lk AS (SELECT Date_ID AS bk, min(dim_date_key) AS sk FROM gold_dates WHERE Date_ID IS NOT NULL GROUP BY 1),
v_lk AS (SELECT event AS bk, min(dim_event_key) AS sk FROM gold_events WHERE event IS NOT NULL GROUP BY 1),
c_lk AS (SELECT country AS bk, min(dim_country_key) AS sk FROM gold_teams WHERE country IS NOT NULL GROUP BY 1)"""

BOOKMARK_SKIPPED_ROWS_SQL = f"""
WITH old AS (SELECT id, Date_ID, event, team, count(*) AS row_count FROM entry_rows
             WHERE Date_ID IS NOT NULL AND Date_ID <= (SELECT max(last_load) FROM load_marks)
             GROUP BY ALL),
{_GOLD_LOOKUPS},
k AS (SELECT o.*, a.sk AS ak, d.sk AS dk, v.sk AS vk, c.sk AS ck FROM old o
      LEFT JOIN a_lk a ON o.id = a.bk LEFT JOIN d_lk d ON o.Date_ID = d.bk
      LEFT JOIN v_lk v ON o.event = v.bk LEFT JOIN c_lk c ON o.team = c.bk)
SELECT id, Date_ID, event, team AS country, row_count FROM k
WHERE NOT EXISTS (SELECT 1 FROM gold_results f WHERE f.dim_athlete_key IS NOT DISTINCT FROM k.ak
  AND f.dim_date_key IS NOT DISTINCT FROM k.dk AND f.dim_event_key IS NOT DISTINCT FROM k.vk
  AND f.dim_country_key IS NOT DISTINCT FROM k.ck)
"""

SCD1_CHANGE_REPORT_SQL = _star_ctes(_BOOKMARK_BATCH, True) + """,
pairs AS (SELECT g.id, g.dim_athlete_key, g.name AS o_name, c.name AS n_name, g.sex AS o_sex,
                 c.sex AS n_sex, g.age AS o_age, c.age AS n_age, g.height AS o_height,
                 c.height AS n_height, g.weight AS o_weight, c.weight AS n_weight
          FROM gold_athletes g JOIN athlete_cand c ON g.id = c.id)
SELECT id, dim_athlete_key, 'name' AS column_name, o_name AS old_value, n_name AS new_value FROM pairs WHERE o_name IS DISTINCT FROM n_name
UNION ALL SELECT id, dim_athlete_key, 'sex', o_sex, n_sex FROM pairs WHERE o_sex IS DISTINCT FROM n_sex
UNION ALL SELECT id, dim_athlete_key, 'age', CAST(o_age AS VARCHAR), CAST(n_age AS VARCHAR) FROM pairs WHERE o_age IS DISTINCT FROM n_age
UNION ALL SELECT id, dim_athlete_key, 'height', CAST(o_height AS VARCHAR), CAST(n_height AS VARCHAR) FROM pairs WHERE o_height IS DISTINCT FROM n_height
UNION ALL SELECT id, dim_athlete_key, 'weight', CAST(o_weight AS VARCHAR), CAST(n_weight AS VARCHAR) FROM pairs WHERE o_weight IS DISTINCT FROM n_weight
"""
