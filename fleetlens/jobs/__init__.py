"""Jobs: one function per report, taking ``(spark, path)``.

``path`` is a folder with the fleet tables as Parquet.  Parameters (weeks,
start dates, segments) are keyword arguments with the reports' usual values.

Some reports have a reference SQL text beside this module (``<name>.sql``),
written for DuckDB over the same tables; :func:`reference_sql` returns it.
"""

from __future__ import annotations

from importlib import resources

_FRAGMENT_DIR = "fragments"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Reference SQL of a report, with the shared definitions it names inlined.

    A ``.sql`` file may start with ``-- with: a b`` to use the common table
    expressions ``fragments/a.sql`` and ``fragments/b.sql`` (in that order).
    """
    body = _read(f"{name}.sql")
    first, _, rest = body.partition("\n")
    if not first.startswith("-- with:"):
        return body
    ctes = [
        f"{frag} AS (\n{_read(f'{_FRAGMENT_DIR}/{frag}.sql').strip()}\n)"
        for frag in first[len("-- with:"):].split()
    ]
    rest = rest.strip()
    head = rest.split(None, 2)
    if head[0].upper() == "WITH" and head[1].upper() == "RECURSIVE":
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + head[2]
    if head[0].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + rest[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + rest


def available_reference_sql() -> list[str]:
    """Names of the reports that have a reference SQL text."""
    root = resources.files(__package__)
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))
