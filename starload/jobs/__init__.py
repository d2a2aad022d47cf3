"""Runnable jobs: each takes a session and the folder holding the tables
(``entry_rows.parquet``, ``load_marks.parquet``, ``gold_*.parquet``,
``entry_files.parquet``) and returns its result as a DataFrame."""
