"""SQL texts that state what some reports return, for checking them in another engine.

Each ``<name>.sql`` file beside this module is plain SQL over views named
after the input tables (``passengers_train``, ``houses_score`` and so on) and
returns the same rows as the report of the same name.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` next to the report code."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all stored SQL texts."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
