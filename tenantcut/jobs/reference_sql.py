"""Reference SQL for the jobs, one file per job, for checking results with another engine.

Each file states what its job returns over the snapshot tables registered as
views under their own names, for the default tenant and application name.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("tenantcut.jobs").joinpath("sql").iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files("tenantcut.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
