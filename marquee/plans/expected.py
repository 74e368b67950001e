"""Expected results of some jobs, stated in SQL (DuckDB dialect).

Each ``<job>.sql`` file sits beside the job's code (here, or beside the
streaming jobs), named for the job it states, and reads the raw tables as views under their own
names.  ``{other_job}`` in a file stands for that job's SQL.  The tests run it
in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent.parent
_FOLDERS = ("plans", "streaming")


def insert_jobs(texts: dict[str, str], known: dict[str, str]) -> dict[str, str]:
    """``texts`` with each ``{job}`` replaced by the SQL that ``known`` has for it."""
    for job, sql in known.items():
        texts = {name: text.replace("{" + job + "}", sql) for name, text in texts.items()}
    return texts


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file beside the batch and streaming jobs."""
    texts = {p.stem: p.read_text() for folder in _FOLDERS for p in sorted((_PACKAGE / folder).glob("*.sql"))}
    return insert_jobs(texts, texts)
