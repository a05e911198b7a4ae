"""Turn entity specs into DataFrame plans.

Building is lazy: every function here returns a plan and runs nothing. Each table
reads only its own source with only the columns it names, so Catalyst prunes the
Parquet scan to those columns and pushes the key ``IS NOT NULL`` filters into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashvault.operators.entities import hub, link, satellite
from hashvault.plans.spec import EntitySpec

ROW_KEY_COLUMNS = ("TABLE_NAME", "ROW_KEY", "HASHDIFF")


def prepare_source(spec: EntitySpec, source: DataFrame) -> DataFrame:
    """Apply the spec's column renames (a source may call a payload column differently)."""
    for old, new in spec.source_renames:
        source = source.withColumnRenamed(old, new)
    return source


def build_entity(
    spec: EntitySpec,
    source: DataFrame,
    *,
    load_ts=None,
    algorithm: str = "MD5",
    earliest: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The vault table ``spec`` describes, built from its raw ``source``.

    With ``buckets`` its rows are placed for a stored table with that many buckets.
    """
    source = prepare_source(spec, source)
    common = dict(
        record_source=spec.label,
        load_ts=load_ts,
        algorithm=algorithm,
        style=spec.style,
        earliest=earliest,
        buckets=buckets,
    )
    if spec.kind == "hub":
        return hub(source, spec.keys, hash_name=spec.key_hash, **common)
    if spec.kind == "link":
        return link(
            source, spec.keys, hash_name=spec.key_hash, hub_hash_names=spec.link_hub_hashes, **common
        )
    return satellite(
        source,
        spec.keys,
        spec.payload,
        hash_name=spec.key_hash,
        order_by=spec.order_by,
        carry=spec.carry,
        **common,
    )


def source_for(spec: EntitySpec, sources: Mapping[str, DataFrame]) -> DataFrame:
    table = spec.source_table
    if table not in sources:
        raise KeyError(f"{spec.name}: source {table} was not supplied")
    return sources[table]


def build_vault(
    specs: Iterable[EntitySpec],
    sources: Mapping[str, DataFrame],
    *,
    load_ts=None,
    algorithm: str = "MD5",
) -> dict[str, DataFrame]:
    """Plans for every spec, keyed by table name. One load time for all of them."""
    return {
        s.name: build_entity(s, source_for(s, sources), load_ts=load_ts, algorithm=algorithm)
        for s in specs
    }


def row_keys(spec: EntitySpec, table: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``(TABLE_NAME, ROW_KEY, HASHDIFF)`` of each row; HASHDIFF is NULL for hubs and links.

    ``extra`` columns of the table follow, for example ``LOAD_TS``.
    """
    hashdiff = F.col("HASHDIFF") if spec.kind == "satellite" else F.lit(None).cast("string")
    return table.select(
        F.lit(spec.name).alias("TABLE_NAME"),
        F.col(spec.first_hash).alias("ROW_KEY"),
        hashdiff.alias("HASHDIFF"),
        *extra,
    )


def vault_row_keys(specs: Iterable[EntitySpec], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(TABLE_NAME, ROW_KEY, HASHDIFF)`` report over several tables (a bag union)."""
    parts = [row_keys(s, tables[s.name]) for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
