"""DuckDB SQL stating what each operator returns, over the input tables registered as views.

Each file is named for the result it computes and serves as an independent statement of
the operator's rules, against which the Spark jobs are tested.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def sql_text(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def names() -> list[str]:
    """Every statement in this folder."""
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))
