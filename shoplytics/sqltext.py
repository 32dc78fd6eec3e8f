"""Loading SQL text kept beside the code that it describes."""

from __future__ import annotations

import os


def load_sql(module_file: str, folder: str, name: str) -> str:
    """Read ``<dir of module_file>/<folder>/<name>.sql``."""
    path = os.path.join(os.path.dirname(os.path.abspath(module_file)), folder, f"{name}.sql")
    with open(path, encoding="utf-8") as fh:
        return fh.read()
