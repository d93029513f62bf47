import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from strata.sources.catalog import TableStore
from strata.sources.files import CSV_WRITE_OPTIONS, folder_status, read_csv_folder

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.options(**CSV_WRITE_OPTIONS) \
        .mode("append").csv(folder)


def test_folder_status(spark, scratch):
    assert folder_status(spark, f"{scratch}/absent") == "MISSING"
    spark.createDataFrame([], SCHEMA).coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch}/empty")
    land(spark, [(1, "a")], f"{scratch}/full")
    assert folder_status(spark, f"{scratch}/full") == "OK"
    assert folder_status(spark, f"{scratch}/empty") in ("EMPTY", "OK")


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    rows = spark.range(40).select("id", F.lit("a").alias("v"), F.col("id").alias("folder"))
    rows.coalesce(1).write.options(**CSV_WRITE_OPTIONS).partitionBy("folder").csv(f"{scratch}/in")
    spark.sparkContext.setJobGroup("listing", "lists forty folders")
    landed = read_csv_folder(spark, f"{scratch}/in", SCHEMA)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) < 40
    assert landed.count() == 40


def test_table_store_switches_versions(spark, scratch):
    store = TableStore(spark, "strata_store_test", f"{scratch}/store").create()
    store.write("t", spark.createDataFrame([(1, "a")], SCHEMA))
    store.write("t", store.read("t").unionByName(spark.createDataFrame([(2, "b")], SCHEMA)))
    assert sorted(r["id"] for r in store.read("t").collect()) == [1, 2]
