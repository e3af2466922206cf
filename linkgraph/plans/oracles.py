"""DuckDB SQL stating what some jobs return, kept beside the jobs as tests of them.

Each ``.sql`` file in this folder is written from the job's definition, not
from its Spark code, and runs over the raw tables registered as views under
their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql(name: str) -> str:
    """The text of ``<name>.sql`` beside this module, with ``@other@`` replaced by
    that file's query as a parenthesised subquery."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    for other in available():
        token = f"@{other}@"
        if token in text:
            body = "\n".join(line for line in sql(other).splitlines() if not line.startswith("--"))
            text = text.replace(token, f"({body})")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
