import datetime as dt

import pytest

from strata.plans import pipelines, schemas
from strata.sources.files import CSV_WRITE_OPTIONS

PROCESSED = "2025-01-02 00:00:00"


def landing(spark, root):
    # invented banking rows, for the test only
    rows = {
        "customers": [(1, "  ann ", "Lee", "Ann@X.example ", "(312) 555-0177", "537-64-2918",
                       dt.date(1990, 1, 1), "12 Oak St", "Taos ", "nm", "01234", dt.date(2020, 1, 1))],
        "accounts": [(10, 1, 101, "012345678901", " checking", -5.0, "Active", dt.date(2020, 1, 1)),
                     (11, None, 999, "000000000011", "credit", None, "closed", dt.date(2021, 1, 1))],
        "branches": [(101, "Main", "Taos", "NM", " west ", dt.date(2000, 1, 1))],
        "transactions": [(7, 10, "2024-12-01T10:00:00", "fee", -3.5, " shop ", "atm", "memo, one",
                          dt.datetime(2024, 12, 1, 11), "landing/transactions/dt=2024-12-01/a.csv"),
                         (7, 10, "2024-12-01T10:00:00", "fee", -3.5, " shop ", "atm", "memo, one",
                          dt.datetime(2024, 12, 1, 11), "landing/transactions/dt=2024-12-01/a.csv"),
                         (None, 12, "bad", "fee", 0.0, "", None, None,
                          dt.datetime(2024, 12, 2, 11), "landing/transactions/dt=2024-12-02/b.csv")],
    }
    folders = {}
    for entity, data in rows.items():
        folders[entity] = f"{root}/{entity}"
        spark.createDataFrame(data, schemas.FEEDS[entity]).coalesce(1).write \
            .options(**CSV_WRITE_OPTIONS).csv(folders[entity])
    return folders


def test_bronze_isolates_a_missing_source(spark, scratch):
    folders = landing(spark, f"{scratch}/landing")
    folders["branches"] = f"{scratch}/landing/nothing_here"
    wh = pipelines.Warehouse(spark, f"{scratch}/wh", "t_isolate")
    results = pipelines.load_bronze(spark, folders, wh["bronze"], PROCESSED)
    status = {r[0]: (r[1], r[2]) for r in results}
    assert status == {"customers": ("OK", 1), "accounts": ("OK", 2), "branches": ("FAILED", 0),
                      "transactions": ("OK", 3)}
    with pytest.raises(pipelines.LayerFailed):
        pipelines.load_bronze(spark, folders, wh["bronze"], PROCESSED, strict=True)


def test_batch_pipeline_rerun_keeps_counts(spark, scratch):
    folders = landing(spark, f"{scratch}/landing")
    wh = pipelines.Warehouse(spark, f"{scratch}/wh", "t_rerun")
    first = pipelines.run_batch_pipeline(spark, folders, wh, "2025-01-01", PROCESSED)
    assert first.failure is None
    counts = sorted(map(tuple, first.counts.collect()))
    assert ("bronze", "transactions", 3) in counts and ("gold", "transactions_enriched", 3) in counts
    second = pipelines.run_batch_pipeline(spark, folders, wh, "2025-01-01", "2025-01-03 00:00:00")
    assert second.failure is None
    assert sorted(map(tuple, second.counts.collect())) == counts
    bronze = wh["bronze"].read("customers").first()
    assert bronze["zip_code"] == "01234" and bronze["first_name"] == "  ann "
    view = wh["gold"].read(pipelines.SECURE_VIEW).first()
    assert (view["ssn"], view["email"], view["address"]) == ("XXX-XX-2918", "an***@x.example", "Oak St")
    assert second.diagnostics is not None and second.diagnostics.count() > 0


def test_silver_takes_every_load_whatever_its_stamp(spark, scratch):
    folders = landing(spark, f"{scratch}/landing")
    wh = pipelines.Warehouse(spark, f"{scratch}/wh", "t_stamps")
    for number, stamp in enumerate([PROCESSED, PROCESSED, "2024-06-01 00:00:00"]):
        if number:  # one more invented transaction lands before each further load
            row = (100 + number, 10, "2024-12-03T10:00:00", "fee", -1.0, "kiosk", "atm", "memo",
                   dt.datetime(2024, 12, 3, 11), f"landing/transactions/dt=2024-12-03/{number}.csv")
            spark.createDataFrame([row], schemas.FEEDS["transactions"]).coalesce(1).write.mode("append") \
                .options(**CSV_WRITE_OPTIONS).csv(folders["transactions"])
        pipelines.load_bronze(spark, folders, wh["bronze"], stamp, strict=True, new_files_only=True)
        pipelines.load_silver(spark, wh["bronze"], wh["silver"], "2025-01-01", stamp, strict=True)
        assert wh["bronze"].read("transactions").count() == wh["silver"].read("transactions").count() == 3 + number
