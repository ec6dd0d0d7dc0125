"""Independent DuckDB SQL statements of what the load and the reports return.

Each statement reads the raw extract tables (registered under their file names) and
derives the first-load warehouse by natural keys, without surrogate keys or Spark.
They serve as cross-checks of the Spark jobs; see ``sql/``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "first_load"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX)


def statement(name: str) -> str:
    """The full statement for ``name``: the shared load chain, then the final query.

    A file whose first line is ``-- base: other`` reads the result of ``other`` as ``base``.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- base:"):
        base = first.split(":", 1)[1].strip()
        return f"WITH base AS ({statement(base)})\n" + text
    prefix = (SQL_DIR / f"{PREFIX}.sql").read_text()
    return prefix.rstrip() + "\n" + text


# Extract tables each statement reads, by the file names of the extracts.
TABLES = ["purchases", "order_lines", "payments", "shoppers", "products", "sellers", "category_translation",
          "address_changes", "purchase_updates"]
