"""Reference SQL statements that state what some jobs return, for DuckDB over the same
tables registered as views under their table names.  Each statement is a ``.sql`` file
beside the job's module, named after the job."""

from __future__ import annotations

from importlib import resources


def reference_statements() -> dict[str, str]:
    out = {}
    for entry in resources.files("haat.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
