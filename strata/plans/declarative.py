"""The incremental (declarative) pipeline: streaming bronze and silver, materialized gold.

Bronze: one file stream per entity appends every landed row (keys arriving
twice are appended twice).  Silver: one stream per entity reads its bronze
table, cleans each row and applies the rules (drop rows without keys, count
warnings).  Gold: five materialized datasets fully recomputed from silver on
every refresh.  Every stream has its own checkpoint and stops when the
available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import gold, schemas, silver
from strata.plans.expectations import ENTITIES, SILVER_RULES
from strata.plans.pipelines import CLEANERS
from strata.session import ensure_utc
from strata.sources.catalog import TableStore
from strata.streaming.ingest import ingest_files
from strata.streaming.stateful import checked_stream

GOLD_DATASETS = ["customers_secure_table", "transactions_enriched", "txn_summary_by_region",
                 "customer_lifetime_value", "dormant_account_alerts"]


def refresh_gold(clean: dict[str, DataFrame], store: TableStore, as_of, processed_at) -> list[tuple[str, int]]:
    """Recompute every gold dataset, unsorted, and replace all that its table held before."""
    ensure_utc(store.spark)
    secure = store.write("customers_secure_table", gold.customers_secure_table(clean["customers"], processed_at),
                         keep_replaced=False)
    stored = {"customers_secure_table": secure} | gold.store_marts(store, clean, as_of, processed_at, keep_replaced=False)
    return [(name, stored[name].count()) for name in GOLD_DATASETS]


def drop_rule_silver(raw: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """Silver under the declarative rules, as a batch: rows without keys dropped."""
    from strata.operators.quality import keep_passing
    return {e: keep_passing(CLEANERS[e](raw[e], as_of), SILVER_RULES[e]) for e in ENTITIES}


def bronze_schema(entity: str) -> T.StructType:
    return T.StructType(schemas.FEEDS[entity].fields + [T.StructField("processDate", T.TimestampType())])


def run_declarative_pipeline(spark: SparkSession, landing: dict[str, str], root: str, database: str, as_of,
                             processed_at) -> list[tuple[str, int]]:
    """Streams into bronze and silver, then a refresh of the gold tables in ``database``; returns rows per dataset."""
    ensure_utc(spark)
    counts = []
    for e in ENTITIES:
        ingest_files(spark, landing[e], schemas.FEEDS[e], f"{root}/bronze/{e}_raw",
                     f"{root}/_checkpoints/bronze_{e}")
        counts.append((f"{e}_raw", spark.read.parquet(f"{root}/bronze/{e}_raw").count()))
    clean = {}
    for e in ENTITIES:
        stream = spark.readStream.schema(bronze_schema(e)).parquet(f"{root}/bronze/{e}_raw")
        cleaned = CLEANERS[e](stream.drop("processDate"), as_of).withColumn(
            "processDate", F.current_timestamp())
        kept, _ = checked_stream(cleaned, SILVER_RULES[e], f"{root}/silver/{e}_clean",
                                 f"{root}/_metrics/{e}", f"{root}/_checkpoints/silver_{e}")
        clean[e] = kept
        counts.append((f"{e}_clean", kept.count()))
    counts += refresh_gold(clean, TableStore(spark, database, f"{root}/gold").create(), as_of, processed_at)
    return counts
