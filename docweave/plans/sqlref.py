"""Reference SQL kept beside the operators, used to cross-check them on another engine."""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("docweave.operators", "docweave.plans", "docweave.streaming")


def reference_sql(name: str) -> str | None:
    """Text of ``<name>.sql`` from the library, or None when the job has no SQL form."""
    for pkg in _PACKAGES:
        f = resources.files(pkg) / f"{name}.sql"
        if f.is_file():
            return f.read_text(encoding="utf-8")
    return None


def all_reference_sql() -> dict[str, str]:
    out = {}
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
