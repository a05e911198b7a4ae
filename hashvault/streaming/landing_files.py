"""Loading landing files into the vault as they arrive, without the ones that don't fit.

The stream consists of the files, not of their rows. Each micro-batch checks its new files
against the declared schema, enters them in the file log of the vault folder and loads those
that fit. Misfits stay where they are; the log names the column at fault. A file that arrives
again under another name is a new file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashvault.functions.audit import load_time_text
from hashvault.functions.hashing import hash_columns
from hashvault.plans.refresh import apply_batch
from hashvault.plans.spec import RESERVED, EntitySpec
from hashvault.plans.store import VaultStore
from hashvault.sources.files import check_files, plain_path
from hashvault.sources.landing import LANDED_DATE, LandingZone, table_of

FILE_LOG = "_file_log"
ACCEPTED, QUARANTINED = "ACCEPTED", "QUARANTINED"

# Names that the vault generates; a delivered column would be mistaken for them.
BARRED = tuple(name for name in RESERVED if name != "HASHDIFF")


def _added_keys(rows: DataFrame, hub: EntitySpec, store: VaultStore, algorithm: str) -> DataFrame:
    """path and KEYS_ADDED: the hub keys that neither the vault nor an earlier file (by path)
    has."""
    known = F.lit(True)
    for key in hub.keys:
        known = known & F.col(key).isNotNull()
    first = rows.where(known).groupBy(hash_columns(hub.keys, algorithm).alias(hub.key_hash)).agg(F.min("path").alias("path"))
    if store.exists(hub.name):
        first = first.join(store.read_keys(hub.name, hub.unique_key), hub.key_hash, "left_anti")
    return first.groupBy("path").agg(F.count("*").alias("KEYS_ADDED"))


def load_files(
    files: DataFrame, zone: LandingZone, specs: Sequence[EntitySpec], store: VaultStore, *, load_ts=None, algorithm: str = "MD5"
) -> None:
    """Checks, logs and loads the files of one micro-batch (path).

    Files in the log aren't checked again. What a file adds is counted before anything is
    loaded, so a micro-batch that stopped half-way is repeated with the same log.
    """
    table = table_of(specs[0].source)
    declared, counted = zone.declared_schema(table), next(spec for spec in specs if spec.kind == "hub")

    def rows_of(paths: list[str]) -> DataFrame:
        return files.sparkSession.read.schema(declared).parquet(*paths)

    new = files
    if store.exists(FILE_LOG):
        new = files.join(store.read(FILE_LOG).select("path"), "path", "left_anti")
    checked = check_files(new, declared, barred=BARRED, besides=[LANDED_DATE]).checkpoint()
    # The paths of one micro-batch, a bounded number.
    if paths := [row["path"] for row in checked.where("PROBLEM IS NULL").collect()]:
        places = files.sparkSession.createDataFrame([(path, path.rpartition(":")[2].lstrip("/")) for path in paths], "path string, place string")
        place = F.regexp_replace(plain_path(F.input_file_name()), "^[^:]*:/*", "")
        rows = rows_of(paths).withColumn("place", place).join(F.broadcast(places), "place")
        checked = checked.join(_added_keys(rows, counted, store, algorithm), "path", "left")
    else:
        checked = checked.withColumn("KEYS_ADDED", F.lit(0))
    status = F.when(F.col("PROBLEM").isNull(), ACCEPTED).otherwise(QUARANTINED)
    log = checked.select("path", "FILE_ROWS", status.alias("STATUS"), "PROBLEM_COLUMN", "PROBLEM", F.coalesce("KEYS_ADDED", F.lit(0)).cast("long").alias("KEYS_ADDED"))
    store.append(log.coalesce(1), FILE_LOG)
    fitting = store.read(FILE_LOG).where(F.col("STATUS") == ACCEPTED).join(files, "path", "left_semi")
    if paths := [row["path"] for row in fitting.collect()]:
        apply_batch(specs, {table: rows_of(paths)}, store, load_ts=load_time_text(load_ts), algorithm=algorithm)


def refresh_from_files(
    zone: LandingZone,
    specs: Sequence[EntitySpec],
    store: VaultStore,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    max_files_per_trigger: int = 1000,
    load_ts=None,
    algorithm: str = "MD5",
) -> StreamingQuery:
    """Starts a query that keeps ``specs``, all of one source, current from the files of its
    landing folder, oldest first. At least one of them has to be a hub, whose new keys the
    log counts per file."""
    if len({spec.source_table for spec in specs}) != 1 or not any(spec.kind == "hub" for spec in specs):
        raise ValueError("files feed tables of one source, a hub among them")
    files = (
        zone.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .load(zone.path(specs[0].source))
        .select("path")
    )
    load = lambda batch, epoch: load_files(batch, zone, specs, store, load_ts=load_ts, algorithm=algorithm)
    return files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
