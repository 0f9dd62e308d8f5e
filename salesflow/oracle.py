"""Reference SQL for DuckDB, kept beside the operators it describes.

Each `<name>.sql` file states in plain SQL what one query returns, over the
input tables registered as views under their own names.  A file may start
with `-- needs: a, b` to use other files' results; `reference_sql` inlines
those as common table expressions so every query is one self-contained
statement.  The tests run these statements in DuckDB and compare the result
with the Spark query.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_PACKAGES = ("salesflow.operators", "salesflow.sources", "salesflow.plans")


@cache
def _sql_files() -> dict[str, str]:
    files = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                files[entry.name[: -len(".sql")]] = entry.read_text()
    return files


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(_sql_files())


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:") :].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.strip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """One self-contained DuckDB statement for `name`, with its dependencies as CTEs."""
    files = _sql_files()
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in stack:
            raise ValueError(f"circular SQL dependency: {' -> '.join(stack + (n,))}")
        if n in order:
            return
        for dep in _needs(files[n]):
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_body(files[n])}\n)" for n in order[:-1]]
    body = _body(files[name])
    if not ctes:
        return body
    if body[:4].upper() == "WITH" and body[4:5].isspace():
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
