"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Tests run these over the same tables, registered as views under their table
names, and compare with the Spark jobs. ``clean_pin``, ``clean_geo`` and
``clean_user`` are views the files may use; :func:`load` inlines them.
"""

from __future__ import annotations

from importlib import resources

# Shared views, in dependency order: each may use the ones before it.
_CLEAN_VIEWS = ("pin_raw", "geo_raw", "user_raw", "pin_parsed", "geo_parsed", "user_parsed",
                "clean_pin", "clean_geo", "clean_user")


def _read(name: str, package: str = __package__) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def load(name: str, package: str = __package__, overrides: dict[str, str] | None = None) -> str:
    """The SQL for ``name`` (a file of ``package``), with the clean views it needs defined as CTEs."""
    return with_views(_read(name, package), name, overrides)


def with_views(sql: str, name: str = "", overrides: dict[str, str] | None = None) -> str:
    """``sql`` with the shared clean views it uses defined as CTEs.

    ``overrides`` replaces the text of shared views, such as the raw inputs.
    """
    body = sql.strip().rstrip(";")
    texts = {v: _read(v).strip().rstrip(";") for v in _CLEAN_VIEWS}
    texts.update({k: v.strip().rstrip(";") for k, v in (overrides or {}).items()})
    needed: set[str] = set()
    for v in reversed(_CLEAN_VIEWS):  # a view can only use earlier ones
        if v != name and (v in body or any(v in texts[w] for w in needed)):
            needed.add(v)
    ctes = [f"{v} AS ({texts[v]})" for v in _CLEAN_VIEWS if v in needed]
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        return f"WITH {', '.join(ctes)},\n{body[4:].lstrip()}"
    return f"WITH {', '.join(ctes)}\n{body}"


def available(package: str = __package__) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in _CLEAN_VIEWS)
