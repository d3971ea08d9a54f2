"""Plain-SQL statements of what some operators return, kept beside their code as
``NAME.sql``.  They are written for DuckDB over the stored tables (registered as views
under their own names) and serve as independent checks of the Spark operators."""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "plans", "sources")


def expected_sql(name: str) -> str:
    for folder in _FOLDERS:
        ref = resources.files("portolan").joinpath(folder, f"{name}.sql")
        if ref.is_file():
            return ref.read_text()
    raise KeyError(name)


def all_expected_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for ref in resources.files("portolan").joinpath(folder).iterdir():
            if ref.name.endswith(".sql"):
                out[ref.name[:-4]] = ref.read_text()
    return dict(sorted(out.items()))
