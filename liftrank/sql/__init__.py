"""DuckDB statements of what several jobs return, used by the tests.

Each file is written differently from the Spark job it checks -- windows and
joins where the job uses one aggregate, brute-force pair counts where the job
uses rank lookups -- so agreement is evidence, not repetition.  Files that
read ``bests`` get the personal-bests statement prepended as a CTE.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


#: Statements that others read by name.
SHARED = {"bests": "personal_bests", "entry_weight_classes": "entry_weight_classes", "scatter_all_raw": "scatter_all_raw", "trends_all_raw": "trends_all_raw"}


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``, with the shared statements that it reads defined in front."""
    text = (HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    used = [table for table, source in SHARED.items() if source != name and name != "personal_bests" and re.search(rf"\b{table}\b", body)]
    if not used:
        return text
    head = "WITH " + ",\n".join(f"{table} AS (\n{load(SHARED[table])}\n)" for table in used)
    stripped = body.lstrip()
    return f"{head},\n{stripped[4:]}" if stripped[:4].upper() == "WITH" else f"{head}\n{stripped}"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
