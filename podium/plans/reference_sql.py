"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each statement sits beside the job code as a ``.sql`` file named for what it
computes; ``{{name}}`` placeholders pull in another statement as a subquery.
They serve as independent checks of the Spark plans over small tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The statement ``name`` with its placeholders expanded."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), body)
