"""DuckDB SQL stating what some jobs return, kept beside the jobs as
``<job>.sql`` files; tests compare the Spark jobs with them."""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
