"""hashvault: a Data Vault 2.0 raw vault on Spark.

Raw landing tables become hubs, links and satellites with deterministic hash keys,
change-detection hashdiffs and audit columns. Tables are built with DataFrame
operators (:mod:`hashvault.operators`) from specs (:mod:`hashvault.plans`), kept
current by full, selective, incremental or streaming refresh, and checked with
not-null, uniqueness, orphan, row-count and freshness reports.
"""

from hashvault.functions.audit import stamp
from hashvault.functions.hashing import hash_columns, hash_text, with_hash, with_hashdiff
from hashvault.functions.ordering import keep_first
from hashvault.operators.entities import hub, link, satellite
from hashvault.plans.build import build_entity, build_vault
from hashvault.plans.spec import EntitySpec
from hashvault.plans.store import VaultStore
from hashvault.sources.landing import LandingZone

__all__ = [
    "EntitySpec",
    "LandingZone",
    "VaultStore",
    "build_entity",
    "build_vault",
    "hash_columns",
    "hash_text",
    "hub",
    "keep_first",
    "link",
    "satellite",
    "stamp",
    "with_hash",
    "with_hashdiff",
]
