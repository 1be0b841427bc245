"""Directory layout for the lake's tables, checkpoints and run records."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Paths under a common ``root``, which can be on any file system that Spark can write to."""

    root: str

    def bronze(self, name: str) -> str:
        """Return the path of a bronze table, which holds raw ingested data."""
        return f"{self.root}/bronze/{name}"

    def silver(self, name: str) -> str:
        """Return the path of a silver table, which holds cleaned data and can always be rebuilt from bronze."""
        return f"{self.root}/silver/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root}/checkpoints/{name}"

    def records(self, name: str) -> str:
        """Return the path for operational records, such as run summaries and quarantined input."""
        return f"{self.root}/records/{name}"
