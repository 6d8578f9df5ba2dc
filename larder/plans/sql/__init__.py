"""Reference SQL (DuckDB dialect) stating what several jobs return, over the stored tables as views.

Each file is named for what it computes and uses the same data-derived defaults as its job.
The test suite runs them next to the Spark jobs and compares the results.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of ``name``; a token ``@@other`` stands for ``(<SQL of other>)``."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"@@(\w+)", lambda m: "(" + load(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
