"""The result of applying a batch of requests to the tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from haat.sources.versions import write_tables


@dataclass
class Changes:
    """``result`` is the job's report; ``tables`` are the new versions of the tables it
    changed (whole tables, or the rows to append when the name ends in ``_new``);
    ``rejects`` lists refused requests with their reason."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None

    def write(self, root: str, version: str, parallel_writes: int = 4) -> dict[str, str]:
        """Persist every changed table and the rejects as one committed version.  Writing fewer tables at
        a time takes less of the driver's memory for their plans."""
        out = dict(self.tables)
        if self.rejects is not None:
            out["rejects"] = self.rejects
        return write_tables(root, version, out, parallel_writes=parallel_writes)
