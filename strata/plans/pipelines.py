"""The batch medallion pipeline: landing CSV to bronze, silver and gold, then diagnostics.

Layers talk to each other through stored tables only.  Each layer isolates
per-entity failures (the other entities still load) and fails at the end if
any entity failed; the pipeline runs the layers in order, retries a failed
layer once, skips later layers after a failure and always runs diagnostics.
Every step is keyed and deterministic, so re-running over the same files
leaves row counts unchanged.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import timestamp_literal
from strata.operators import audits
from strata.operators.changes import upsert
from strata.plans import diagnostics, gold, schemas, silver
from strata.plans.expectations import ENTITIES
from strata.plans.gold import SECURE_VIEW
from strata.session import ensure_utc
from strata.sources.catalog import TableStore
from strata.sources.files import folder_status, path_exists
from strata.sources import loads
from strata.sources.tables import replace_table
from strata.sources.files import read_csv_folder, read_csv_paths

GOLD_TABLES = ["transactions_enriched", "txn_summary_by_region", "customer_lifetime_value",
               "dormant_account_alerts"]


class LayerFailed(RuntimeError):
    """Raised at the end of a layer in which at least one entity failed."""

    def __init__(self, layer: str, results: list):
        super().__init__(f"{layer} failed for " + ", ".join(r[0] for r in results if r[1] != "OK"))
        self.results = results


@dataclass
class Warehouse:
    """The three layers of one pipeline: databases named ``<prefix>_<layer>`` under ``root``."""

    spark: SparkSession
    root: str
    prefix: str
    stores: dict = field(default_factory=dict)

    def __post_init__(self):
        for layer in ("bronze", "silver", "gold"):
            self.stores[layer] = TableStore(self.spark, f"{self.prefix}_{layer}",
                                            f"{self.root}/{layer}").create()

    def __getitem__(self, layer: str) -> TableStore:
        return self.stores[layer]


def preflight(spark: SparkSession, landing: dict[str, str]) -> dict[str, str]:
    """Status (OK, EMPTY or MISSING) of each landing folder."""
    return {name: folder_status(spark, folder) for name, folder in landing.items()}


def load_bronze(spark: SparkSession, landing: dict[str, str], store: TableStore, processed_at,
                strict: bool = False, new_files_only: bool = False) -> list[tuple]:
    """Land each entity's CSV folder into its bronze table.

    A first load appends the rows as they are; later loads upsert by key
    (transactions with arrival time as sequence).  With ``new_files_only``
    each table keeps a registry of the files it loaded and a load reads only
    files missing from it, so re-running over the same files changes nothing.
    Returns one ``(table_name, status, row_count, error)`` per entity.
    """
    ensure_utc(spark)
    status = preflight(spark, landing)
    results = []
    for entity in landing:
        try:
            if status.get(entity) != "OK":
                raise FileNotFoundError(f"landing folder for {entity} is {status.get(entity)}")
            registry = f"{store.root}/_loaded_files/{entity}"
            if new_files_only:
                paths = loads.new_files(spark, landing[entity], registry)
                if not paths and store.exists(entity):
                    results.append((entity, "OK", store.read(entity).count(), None))
                    continue
                rows = read_csv_paths(spark, paths, schemas.FEEDS[entity])
            else:
                rows = read_csv_folder(spark, landing[entity], schemas.FEEDS[entity])
            rows = rows.withColumn("processDate", timestamp_literal(processed_at))
            if store.exists(entity):
                rows = upsert(store.read(entity), rows, schemas.KEYS[entity],
                              sequence=schemas.SEQUENCES.get(entity))
            stored = store.write(entity, rows)
            if new_files_only:
                per_file = spark.createDataFrame([], "file_path string, rows bigint")
                loads.record_files(spark, registry, paths, per_file, str(processed_at))
            results.append((entity, "OK", stored.count(), None))
        except Exception as exc:  # isolate the entity, report, continue
            count = store.read(entity).count() if store.exists(entity) else 0
            results.append((entity, "FAILED", count, str(exc)))
    if strict and any(r[1] != "OK" for r in results):
        raise LayerFailed("bronze", results)
    return results


CLEANERS = {
    "customers": lambda df, as_of: silver.clean_customers(df, as_of),
    "accounts": lambda df, as_of: silver.clean_accounts(df, as_of),
    "branches": lambda df, as_of: silver.clean_branches(df),
    "transactions": lambda df, as_of: silver.clean_transactions(df),
}


def load_silver(spark: SparkSession, bronze: TableStore, store: TableStore, as_of, processed_at,
                strict: bool = False) -> list[tuple]:
    """Clean every bronze table into silver, keeping every row.

    A silver table is rebuilt whenever its bronze table has a new version, so
    it holds every bronze row whatever stamp a load carried; without a new
    version it stays as it is.

    Returns ``(table_name, row_count, bad_dates, blank_merchants, status, error)``.
    """
    ensure_utc(spark)
    missing = [e for e in ENTITIES if not bronze.exists(e)]
    if missing:
        raise LayerFailed("silver", [(e, "MISSING") for e in missing])
    results = []
    for entity in ENTITIES:
        try:
            mark, version = f"{store.root}/_bronze_versions/{entity}", bronze.version(entity)
            if (store.exists(entity) and path_exists(spark, mark)
                    and not spark.read.parquet(mark).where(F.col("version") == version).isEmpty()):
                results.append(_silver_result(entity, store.read(entity)))
                continue
            cleaned = CLEANERS[entity](bronze.read(entity).drop("processDate"), as_of)
            stored = store.write(entity, cleaned.withColumn("processDate", timestamp_literal(processed_at)))
            spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(mark)
            results.append(_silver_result(entity, stored))
            continue
        except Exception as exc:  # isolate the entity, report, continue
            results.append((entity, 0, 0, 0, "FAILED", str(exc)))
    if strict and any(r[4] != "OK" for r in results):
        raise LayerFailed("silver", [(r[0], r[4]) for r in results])
    return results


def _silver_result(entity: str, stored: DataFrame) -> tuple:
    """Row count and, for transactions, merchant and date hygiene after the load."""
    if entity != "transactions":
        return (entity, stored.count(), 0, 0, "OK", None)
    m = stored.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("transaction_date").isNull()).alias("bad"),
                   F.count_if(F.col("merchant") == "UNKNOWN").alias("blank")).first()
    return (entity, m["n"], m["bad"], m["blank"], "OK", None)


def publish_gold(spark: SparkSession, silver_store: TableStore, store: TableStore, as_of,
                 processed_at) -> list[tuple]:
    """Masking functions, the secure view, the fact and the three marts.

    Returns ``(object_name, object_kind, row_count)`` per published object.
    """
    ensure_utc(spark)
    gold.publish_secure_view(silver_store, store)
    marts = gold.store_marts(store, {e: silver_store.read(e) for e in ENTITIES}, as_of, processed_at)
    store.write("activity_flag_counts", gold.activity_flag_counts(marts["dormant_account_alerts"])
                .withColumn("processDate", timestamp_literal(processed_at)))
    out = [("customers_secure_view", "view", store.read(SECURE_VIEW).count())]
    out += [(name, "table", store.read(name).count()) for name in GOLD_TABLES]
    return out


def run_diagnostics(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The troubleshooting suite over all layers, as one (check, subject, metric, value) table."""
    frames = []
    expected = {"bronze": list(ENTITIES), "silver": list(ENTITIES),
                "gold": GOLD_TABLES + [SECURE_VIEW]}

    def rows(check: str, df: DataFrame, subject: str, metrics: list[str]) -> None:
        for m in metrics:
            frames.append(df.select(F.lit(check).alias("check_name"),
                                    F.col(subject).cast("string").alias("subject"),
                                    F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")))

    for layer, names in expected.items():
        inv = audits.table_inventory(spark, names, wh[layer].database)
        rows(f"inventory_{layer}", inv, "table_name", ["status", "row_count"])
    bronze = {e: wh["bronze"].read(e) for e in ENTITIES if wh["bronze"].exists(e)}
    if len(bronze) == len(ENTITIES):
        rows("parity", diagnostics.row_count_parity(bronze), "entity",
             ["bronze_count", "silver_count", "gold_count", "status"])
        rows("null_audit", diagnostics.null_audit(bronze).withColumn(
            "subject", F.concat_ws(".", "entity", "column_name")), "subject", ["null_count", "total_rows"])
        rows("orphan_audit", diagnostics.orphan_audit(bronze), "relationship", ["orphan_count"])
        rows("load_history", audits.load_history(bronze["transactions"]), "position",
             ["processDate", "row_count"])
    stamped = {f"{layer}.{n}": wh[layer].read(n) for layer in ("bronze", "silver", "gold")
               for n in expected[layer] if n != SECURE_VIEW and wh[layer].exists(n)}
    if stamped:
        rows("freshness", audits.latest_stamp(stamped), "table_name", ["last_updated", "position"])
    if wh["gold"].exists(SECURE_VIEW):
        leak = diagnostics.pii_leak_audit(wh["gold"].read(SECURE_VIEW)).withColumn("subject", F.lit(SECURE_VIEW))
        rows("pii_leak", leak, "subject",
             ["unmasked_ssn", "unmasked_email", "unmasked_phone", "total_rows_checked"])
    for layer in ("bronze", "silver", "gold"):
        for n in expected[layer]:
            if n != SECURE_VIEW and wh[layer].exists(n):
                health = audits.file_health(wh[layer].read(n), f"{layer}.{n}")
                rows("file_health", health, "table_name", ["file_count", "total_bytes", "small_files"])
    return audits.union_all(frames)


def _with_retry(fn, retries: int):
    for attempt in range(retries + 1):
        try:
            return fn(), None
        except Exception as exc:  # retried, then reported
            if attempt == retries:
                return None, exc
    return None, None


@dataclass
class PipelineRun:
    counts: DataFrame
    diagnostics: DataFrame | None
    failure: Exception | None


def run_batch_pipeline(spark: SparkSession, landing: dict[str, str], wh: Warehouse, as_of,
                       processed_at, retries: int = 1) -> PipelineRun:
    """Run bronze, silver, gold in order, then diagnostics.

    Returns the row count of every stored object per layer, the diagnostics
    report and the failure, if any.  A failed layer is retried ``retries``
    times; later layers are skipped after a failure; diagnostics always run.
    """
    if any(status != "OK" for status in preflight(spark, landing).values()):
        failure: Exception | None = FileNotFoundError("a landing folder is missing or empty")
    else:
        _, failure = _with_retry(lambda: load_bronze(spark, landing, wh["bronze"], processed_at,
                                                     strict=True, new_files_only=True), retries)
    if failure is None:
        _, failure = _with_retry(lambda: load_silver(spark, wh["bronze"], wh["silver"], as_of,
                                                     processed_at, strict=True), retries)
    if failure is None:
        _, failure = _with_retry(lambda: publish_gold(spark, wh["silver"], wh["gold"], as_of,
                                                      processed_at), retries)
    counts = []
    for layer in ("bronze", "silver"):
        for e in ENTITIES:
            if wh[layer].exists(e):
                counts.append((layer, e, wh[layer].read(e).count()))
    if wh["gold"].exists(SECURE_VIEW):
        counts.append(("gold", "customers_secure_view", wh["gold"].read(SECURE_VIEW).count()))
    for name in GOLD_TABLES:
        if wh["gold"].exists(name):
            counts.append(("gold", name, wh["gold"].read(name).count()))
    try:
        report = replace_table(run_diagnostics(spark, wh), f"{wh['gold'].root}/_diagnostics/{uuid.uuid4().hex}")
    except Exception:  # diagnostics never hide the layer results
        logging.getLogger(__name__).exception("the diagnostics failed")
        report = None
    result = spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")
    return PipelineRun(result, report, failure)
