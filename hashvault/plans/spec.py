"""Entity specs: what a hub, link or satellite is built from.

A spec is a frozen description, not a query: the build step turns it into a
DataFrame plan. Specs come from code (:mod:`hashvault.plans.models`) or from a
model description table with one row per vault table (``ENTITY_NAME``, ``DV_TYPE``,
``SOURCE_TABLE``, ``PARENT_HUB``, ``BUSINESS_KEYS``, ``PAYLOAD_COLUMNS``, ``TAGS``,
``TARGET_LAG_HOURS``). In a model description a satellite lists only its payload
and takes its keys from its parent hub; a link lists its keys but not its hubs.

The same description may come as a JSON document: ``entities`` with ``name``, ``columns``
(business keys marked ``isBusinessKey``) and ``meta`` (``dv_type``, ``source_table``,
``parent_hub`` of a satellite; ``tags`` and ``target_lag_hours`` if wanted).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from hashvault.operators.entities import default_hub_hash_name
from hashvault.sources.landing import table_of

KINDS = ("hub", "link", "satellite")
PREFIXES = {"hub": "HUB_", "link": "LINK_", "satellite": "SAT_"}
RESERVED = ("LOAD_TS", "RECORD_SOURCE", "HASHDIFF")


@dataclass(frozen=True)
class EntitySpec:
    name: str
    kind: str
    source: str
    keys: tuple[str, ...]
    payload: tuple[str, ...] = ()
    parent: str | None = None
    tags: tuple[str, ...] = ()
    target_lag_hours: int = 24
    hash_name: str | None = None
    hub_hash_names: tuple[str, ...] = ()
    record_source: str | None = None
    style: str = "vault"
    order_by: tuple[str, ...] = ()
    carry: tuple[str, ...] = ()
    source_renames: tuple[tuple[str, str], ...] = field(default=())

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"{self.name}: unknown kind {self.kind!r}")

    @property
    def source_table(self) -> str:
        """Upper-case name of the raw table the entity reads."""
        return table_of(self.source)

    @property
    def key_hash(self) -> str:
        """Name of the entity's first hash column (its row key)."""
        if self.hash_name:
            return self.hash_name
        if self.kind == "hub":
            return f"HK_H_{self.name}"
        if self.kind == "link":
            return f"HK_L_{self.name}"
        if not self.parent:
            raise ValueError(f"{self.name}: a satellite needs a parent hub")
        return f"HK_H_{self.parent}"

    @property
    def unique_key(self) -> tuple[str, ...]:
        """Columns a stored table is unique on."""
        if self.kind == "satellite":
            return (self.key_hash, "HASHDIFF")
        return (self.key_hash,)

    @property
    def link_hub_hashes(self) -> tuple[str, ...]:
        return self.hub_hash_names or tuple(default_hub_hash_name(k) for k in self.keys)

    @property
    def label(self) -> str:
        """Value of the record-source audit column.

        Vault style: the last part of the source name as written; script style: the
        full source name.
        """
        if self.record_source:
            return self.record_source
        if self.style == "vault":
            return self.source.strip().split(".")[-1].strip()
        return self.source

    @property
    def first_hash(self) -> str:
        return self.key_hash


def _as_tuple(value) -> tuple[str, ...]:
    if value is None:
        return ()
    return tuple(value)


def model_rows(model: DataFrame) -> list[dict]:
    """The model description's rows as plain dicts.

    A model description holds one row per vault table and does not grow with the
    data, so reading it on the driver is bounded.
    """
    return [r.asDict(recursive=True) for r in model.orderBy("ENTITY_NAME").collect()]


def rows_from_json(text: str) -> list[dict]:
    """Model description rows from a JSON document, for :func:`validate_rows` and
    :func:`specs_from_rows`. A document of another shape raises ``ValueError``."""
    document = json.loads(text)
    entities = document.get("entities") if isinstance(document, dict) else None
    if not isinstance(entities, list) or not all(isinstance(e, dict) for e in entities):
        raise ValueError("a model document needs a list of entities")
    rows = []
    for number, entity in enumerate(entities, 1):
        meta, columns = entity.get("meta") or {}, entity.get("columns") or []
        if not entity.get("name") or not all(isinstance(c, dict) and c.get("name") for c in columns):
            raise ValueError(f"entity {number} of the model or one of its columns has no name")
        satellite = meta.get("dv_type") == "satellite"
        rows.append(
            {
                "ENTITY_NAME": entity["name"],
                "DV_TYPE": meta.get("dv_type"),
                "SOURCE_TABLE": meta.get("source_table"),
                "PARENT_HUB": meta.get("parent_hub"),
                # A satellite's keys are those of its hub, whether it repeats them or not.
                "BUSINESS_KEYS": [c["name"] for c in columns if c.get("isBusinessKey") and not satellite],
                "PAYLOAD_COLUMNS": [c["name"] for c in columns if satellite and not c.get("isBusinessKey")],
                "TAGS": list(meta.get("tags") or []),
                "TARGET_LAG_HOURS": meta.get("target_lag_hours"),
            }
        )
    names = [r["ENTITY_NAME"] for r in rows]
    if repeated := sorted({n for n in names if names.count(n) > 1}):
        raise ValueError(f"the model names {repeated} more than once")
    return rows


def specs_from_rows(rows: Iterable[Mapping]) -> list[EntitySpec]:
    """Turn model description rows into specs (validate them first)."""
    rows = list(rows)
    hubs = {r["ENTITY_NAME"]: r for r in rows if r["DV_TYPE"] == "hub"}
    specs = []
    for r in rows:
        kind = r["DV_TYPE"]
        if kind == "satellite":
            parent = hubs[r["PARENT_HUB"]]
            keys = _as_tuple(parent["BUSINESS_KEYS"])
        else:
            keys = _as_tuple(r["BUSINESS_KEYS"])
        specs.append(
            EntitySpec(
                name=r["ENTITY_NAME"],
                kind=kind,
                source=r["SOURCE_TABLE"],
                keys=keys,
                payload=_as_tuple(r.get("PAYLOAD_COLUMNS")),
                parent=r.get("PARENT_HUB"),
                tags=_as_tuple(r.get("TAGS")),
                target_lag_hours=int(r.get("TARGET_LAG_HOURS") or 24),
            )
        )
    return specs


def specs_from_model(model: DataFrame) -> list[EntitySpec]:
    return specs_from_rows(model_rows(model))


def validate_rows(
    rows: Sequence[Mapping], source_columns: Mapping[str, Sequence[str]]
) -> list[tuple[str, bool, str | None]]:
    """Check each model row; return ``(ENTITY_NAME, VALID, PROBLEM)`` per row.

    ``source_columns`` maps an upper-case raw table name to its stored columns.
    """
    hubs = {r["ENTITY_NAME"]: r for r in rows if r.get("DV_TYPE") == "hub"}
    out = []
    for r in rows:
        name = r.get("ENTITY_NAME") or ""
        kind = r.get("DV_TYPE")
        keys = list(r.get("BUSINESS_KEYS") or [])
        payload = list(r.get("PAYLOAD_COLUMNS") or [])
        problems = []
        if kind not in KINDS:
            problems.append(f"unknown DV_TYPE {kind!r}")
        elif not name.startswith(PREFIXES[kind]):
            problems.append(f"name does not start with {PREFIXES[kind]} for a {kind}")
        source = r.get("SOURCE_TABLE") or ""
        table = table_of(source) if source else ""
        columns = source_columns.get(table)
        if columns is None:
            problems.append(f"source {source!r} names no raw table")
            columns = []
        else:
            absent = [c for c in keys + payload if c not in columns]
            if absent:
                problems.append(f"columns {absent} not in {table}")
        if kind == "hub" and len(keys) < 1:
            problems.append("a hub needs at least one business key")
        if kind == "link" and len(keys) < 2:
            problems.append("a link needs at least two business keys")
        if kind == "satellite":
            if len(payload) < 1:
                problems.append("a satellite needs at least one payload column")
            parent = r.get("PARENT_HUB")
            if parent not in hubs:
                problems.append(f"parent hub {parent!r} is not a hub of the model")
            else:
                parent_keys = list(hubs[parent].get("BUSINESS_KEYS") or [])
                if table in source_columns:
                    absent = [c for c in parent_keys if c not in columns]
                    if absent:
                        problems.append(f"parent keys {absent} not in {table}")
        clash = [c for c in keys + payload if c.upper() in RESERVED or c.upper().startswith("HK_")]
        if clash:
            problems.append(f"columns {clash} clash with generated column names")
        out.append((name, not problems, "; ".join(problems) if problems else None))
    return out
