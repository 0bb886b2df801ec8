"""Tables built from hand-supplied literal rows with the declared types.

Lookups such as colours, sizes, brands and tenants, and the name pools of the
generators, start life as literal rows. ``seed_table`` types them with the
model's schema (never inferred), rejects rows with the wrong number of fields,
fills omitted columns with their defaults and numbers rows without an id after
the largest id given.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantry import model


class SeedRowError(ValueError):
    """A literal row does not fit its table."""


def _defaults(name: str, now: dt.datetime) -> dict[str, object]:
    """Column defaults of the shop tables: creation time, active flags and tenant keys."""
    d: dict[str, object] = {"created": now}
    if name == "tenants":
        d["active"] = True
    if name in ("products", "articles"):
        d["currentlyactive"] = True
    if name == "shop_orders":
        d["ordertimestamp"] = now
    return d


def seed_table(
    spark: SparkSession,
    name: str,
    rows: Sequence[Sequence[object] | dict[str, object]],
    columns: Sequence[str] | None = None,
    now: dt.datetime | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A typed table from literal rows.

    Rows are tuples in ``columns`` order (the full schema order by default) or
    dicts. A tuple whose length differs from the column list is an error.
    Columns not supplied get the table's default (creation time ``now``,
    ``active``/``currentlyactive`` true, a fresh tenant ``key``) or NULL; an
    explicit None stays NULL, except in ``id``: rows without an id get
    consecutive ids after the largest id supplied.
    """
    schema = schema or model.SCHEMAS[name]
    cols = list(columns or schema.fieldNames())
    unknown = [c for c in cols if c not in schema.fieldNames()]
    if unknown:
        raise SeedRowError(f"{name} has no columns {unknown}")
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    defaults = _defaults(name, now)
    as_dicts = []
    for i, r in enumerate(rows):
        if isinstance(r, dict):
            bad = [c for c in r if c not in schema.fieldNames()]
            if bad:
                raise SeedRowError(f"row {i} of {name} names unknown columns {bad}")
            as_dicts.append(dict(r))
        else:
            if len(r) != len(cols):
                raise SeedRowError(f"row {i} of {name} has {len(r)} fields, expected {len(cols)}")
            as_dicts.append(dict(zip(cols, r)))
    given_ids = [d["id"] for d in as_dicts if d.get("id") is not None]
    next_id = (max(given_ids) if given_ids else 0) + 1
    out = []
    for d in as_dicts:
        row = {}
        for f in schema.fields:
            if f.name == "id" and d.get("id") is None:
                row[f.name] = next_id
                next_id += 1
            elif f.name in d:
                row[f.name] = d[f.name]
            elif f.name == "key" and name == "tenants":
                row[f.name] = str(uuid.uuid4())
            else:
                row[f.name] = defaults.get(f.name)
        out.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def seed_enum_check(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows of a seeded table whose enum column holds a value outside ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
