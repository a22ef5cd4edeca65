"""DuckDB SQL that states what each job returns, for checking the Spark jobs.

Each statement runs over views named after the raw tables (shoppers,
products, shop_orders, order_lines, stock_moves).  ``sql/models.sql`` holds the
staging and core models as common table expressions; ``sql/<job>.sql`` holds
one job's query on top of them.  A line ``-- uses <job>`` in it makes that job's
result available under its name.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

_USES = "-- uses "


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return resources.files("shopwarehouse.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("shopwarehouse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "models.sql")


def query_sql(name: str) -> str:
    """The complete statement for one job, with the model CTEs in front."""
    return with_models(_read(name))


def with_models(sql: str) -> str:
    """A statement over the models: the model CTEs are put in front of ``sql``."""
    lines = sql.strip().splitlines()
    notes = [ln for ln in lines if ln.startswith("--") and not ln.startswith(_USES)]
    used = [ln.removeprefix(_USES).strip() for ln in lines if ln.startswith(_USES)]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    models = "\n".join(notes + [_read("models").strip()]) + "".join(f",\n{name} AS (\n{_read(name).strip()}\n)" for name in used)
    if body[:4].upper() == "WITH":
        return f"WITH {models},\n{body[4:].lstrip()}"
    return f"WITH {models}\n{body}"
