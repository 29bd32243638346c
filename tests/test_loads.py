"""Bronze loads from CSV extracts: bad rows set aside, too many fail the
load, and a failure leaves the previous table readable."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.runs import ingest, layers, loads
from strata.runs.sales_history import SalesHistory
from strata.sources import schemas
from strata.sources.extracts import CUSTOMER_EXTRACT, number_lines
from strata.sources.warehouse import Warehouse
from strata.streaming import pipelines

HEADER = ",".join(schemas.CRM_CUST_INFO.names)


def _write(folder: Path, table: str, lines: list[str]) -> None:
    (folder / f"{table}.csv").write_text("\n".join([HEADER, *lines]) + "\n")


def test_bad_rows_are_set_aside(spark, tmp_path):
    # made-up customer extract with a few malformed rows
    _write(tmp_path, "crm_cust_info", [
        "1,CU001, Ann ,Lee,M,F,2024-01-01",
        "x1,CU002,Bo,Kim,S,M,2024-01-02",          # text in an integer
        "3,CU003,Cy,Roe,S,M",                      # too few fields
        "4,CU004,Di,Lo,S,M,2024-01-04,extra",      # too many fields
        "5,CU005,Ed,Li,S,M,2024-02-30",            # impossible date
        "6," + "K" * 51 + ",Fay,Wu,S,F,2024-01-06",  # longer than declared
        ",,,,,,",                                  # all empty: NULLs
    ])
    wh = Warehouse.create(spark, "test_bronze")
    rows = loads.load_bronze_table(wh, str(tmp_path / "crm_cust_info.csv"), schemas.CRM_CUST_INFO)
    assert rows == 2
    got = sorted(wh.read("bronze", "crm_cust_info").collect(), key=str)
    assert got[0].cst_firstname == " Ann " and got[0].cst_create_date == dt.date(2024, 1, 1)
    rejected = wh.read("bronze", loads.REJECTED_TABLE).collect()
    assert sorted(r.reason for r in rejected) == ["bad_value"] * 3 + ["field_count"] * 2


def test_too_many_bad_rows_fail_and_keep_previous_table(spark, tmp_path):
    good, bad = tmp_path / "good", tmp_path / "bad"
    good.mkdir()
    bad.mkdir()
    _write(good, "crm_cust_info", ["1,CU001,Ann,Lee,M,F,2024-01-01"])
    _write(bad, "crm_cust_info", ["1,CU001,Ann,Lee,M,F,2024-01-01"] + ["oops"] * 11)
    wh = Warehouse.create(spark, "test_fail")
    loads.load_bronze_table(wh, str(good / "crm_cust_info.csv"), schemas.CRM_CUST_INFO)
    with pytest.raises(loads.LoadError):
        loads.load_bronze_table(wh, str(bad / "crm_cust_info.csv"), schemas.CRM_CUST_INFO)
    assert wh.read("bronze", "crm_cust_info").count() == 1
    # exactly ten bad rows are tolerated
    _write(bad, "crm_cust_info", ["1,CU001,Ann,Lee,M,F,2024-01-01"] * 2 + ["oops"] * 10)
    assert loads.load_bronze_table(wh, str(bad / "crm_cust_info.csv"), schemas.CRM_CUST_INFO) == 2


def test_failed_layer_is_audited_and_stops(spark, tmp_path):
    _write(tmp_path, "crm_cust_info", ["1,CU001,Ann,Lee,M,F,2024-01-01"])
    wh = Warehouse.create(spark, "test_audit")
    audit = loads.LoadAudit(wh)
    with pytest.raises(loads.LoadError):
        loads.load_bronze(wh, str(tmp_path), audit)  # second extract is missing
    rows = {(r.table_name, r.status) for r in audit.run_rows().collect()}
    assert ("crm_cust_info", "success") in rows and ("crm_prd_info", "failed") in rows
    assert (None, "failed") in rows
    assert not wh.exists("bronze", "crm_sales_details")


def test_silver_load_is_repeatable(spark, small_dir):
    wh = Warehouse.create(spark, "test_silver")
    first = loads.load_silver_from_tables(spark, small_dir, warehouse=wh).collect()
    snapshot = sorted(map(tuple, wh.read("silver", "silver_customers").collect()), key=str)
    second = loads.load_silver_from_tables(spark, small_dir, warehouse=wh).collect()
    assert first == second
    assert sorted(map(tuple, wh.read("silver", "silver_customers").collect()), key=str) == snapshot


def test_the_first_line_is_the_header_whatever_it_says(spark, tmp_path):
    # made-up location extract: other column names, and a data row that looks like a header
    (tmp_path / "erp_loc_a101.csv").write_text("CustomerId,Country\ncid,cntry\nCS-1,DE\n\n")
    wh = Warehouse.create(spark, "test_header")
    assert loads.load_bronze_table(wh, str(tmp_path / "erp_loc_a101.csv"), schemas.ERP_LOC_A101) == 2
    assert {tuple(r) for r in wh.read("bronze", "erp_loc_a101").collect()} == {("cid", "cntry"), ("CS-1", "DE")}


def test_a_corrected_file_is_judged_on_its_own_lines(spark):
    # made-up deliveries of one file: rejected for bad lines, then corrected; "1" and a carriage return is no integer
    def delivery(lines):
        rows = [("source_crm/cust_info_00001.csv", i + 1, x) for i, x in enumerate([HEADER, *lines])]
        return spark.createDataFrame(rows, "file_name string, line_no long, line string")

    wh = Warehouse.create(spark, "test_delivery")
    first = ingest.ingest_extracts(wh, delivery(["1\r,CU1,Ann,Lee,M,F,2024-01-01"] * 11), CUSTOMER_EXTRACT)
    assert (first.accepted_rows, first.bad_lines, first.rejected_files) == (0, 11, 1)
    again = ingest.ingest_extracts(wh, delivery(["1,CU1,Ann,Lee,M,F,2024-01-01"] * 11), CUSTOMER_EXTRACT)
    assert (again.accepted_rows, again.rejected_files) == (11, 0)


def test_a_failed_publish_keeps_the_old_star(spark, small_dir, monkeypatch):
    wh = Warehouse.create(spark, "test_star")
    loads.publish_gold_from_tables(spark, small_dir, warehouse=wh)
    names = ("dim_customers", "dim_product", "fact_sales")
    before = [wh.location("gold", n) for n in names]

    def fail(*_, **__):
        raise RuntimeError("no fact today")

    monkeypatch.setattr(layers.gold, "fact_sales", fail)
    audit = loads.LoadAudit(wh)
    with pytest.raises(loads.LoadError):
        loads.publish_gold(wh, audit)
    assert [wh.location("gold", n) for n in names] == before
    assert {r.table_name: r.status for r in audit.run_rows().collect()} == {
        "dim_customers": "success", "dim_product": "success", "fact_sales": "failed", None: "failed"}


def test_tables_that_cannot_all_switch_stay_as_they_were(spark, monkeypatch):
    wh = Warehouse.create(spark, "test_switch")

    def write(table, value):
        return wh.write_version("gold", table, spark.createDataFrame([(value,)], "v int"))

    for name in ("a", "b"):
        wh.commit(write(name, 1))
    point = wh._point

    def fail_at_b(staged):
        if staged.table == "b" and staged.location == second.location:
            raise RuntimeError("catalog lost")
        point(staged)

    first, second, third = write("c", 2), write("b", 2), write("a", 2)
    monkeypatch.setattr(wh, "_point", fail_at_b)
    with pytest.raises(RuntimeError):
        wh.commit_together([third, first, second])
    assert [wh.read("gold", name).first()["v"] for name in ("a", "b")] == [1, 1]
    assert not wh.exists("gold", "c")


def test_a_failed_declaration_keeps_the_old_table(spark, monkeypatch):
    wh = Warehouse.create(spark, "test_declare")
    wh.publish("gold", "a", spark.createDataFrame([(1,)], "v int"))

    def fail(*_):
        raise RuntimeError("catalog lost")

    monkeypatch.setattr(wh, "_create", fail)
    with pytest.raises(RuntimeError):
        wh.publish("gold", "a", spark.createDataFrame([("x",)], "w string"))
    assert wh.read("gold", "a").first()["v"] == 1


def test_appends_refuse_text_longer_than_declared(spark):
    wh = Warehouse.create(spark, "test_append")
    places = spark.createDataFrame([("CS-1", "DE")], "cid string, cntry string")
    wh.publish("bronze", "erp_loc_a101", places, schemas.ERP_LOC_A101, enforce_lengths=True)
    with pytest.raises(Exception, match="longer than 50"):
        wh.append("bronze", "erp_loc_a101", places.withColumn("cid", F.repeat("cid", 20)), schemas.ERP_LOC_A101)
    assert wh.append("bronze", "erp_loc_a101", places, schemas.ERP_LOC_A101) == 1
    assert wh.read("bronze", "erp_loc_a101").count() == 2


def test_bad_rows_count_per_file(spark, tmp_path):
    # made-up extract in two files, each with six malformed rows
    folder = tmp_path / "erp_loc_a101.csv"
    folder.mkdir()
    for name in ("a.csv", "b.csv"):
        (folder / name).write_text("cid,cntry\n" + "CS-1,DE\n" + "oops\n" * 6)
    wh = Warehouse.create(spark, "test_per_file")
    assert loads.load_bronze_table(wh, str(folder), schemas.ERP_LOC_A101) == 2
    assert wh.read("bronze", loads.REJECTED_TABLE).groupBy("file_name", "version").count().count() == 2


def test_bad_rows_of_an_extract_in_parts_count_together(spark, tmp_path):
    # made-up extract in two parts, each with six malformed rows
    folder = tmp_path / "erp_loc_a101.csv"
    folder.mkdir()
    for name in ("part-0.csv", "part-1.csv"):
        (folder / name).write_text("cid,cntry\n" + "CS-1,DE\n" + "oops\n" * 6)
    wh = Warehouse.create(spark, "test_in_parts")
    with pytest.raises(loads.LoadError, match="erp_loc_a101.csv: 12 rows"):
        loads.load_bronze_table(wh, str(folder), schemas.ERP_LOC_A101, in_parts=True)
    assert loads.load_bronze_table(wh, str(folder), schemas.ERP_LOC_A101, 12, in_parts=True) == 2


def test_a_repeated_delivery_completes_an_interrupted_one(spark, monkeypatch):
    # made-up customer file; the first try stops after its rows are stored
    lines = spark.createDataFrame([("source_crm/cust_info_00001.csv", 0, x) for x in (
        HEADER, "1,CU1,Ann,Lee,M,F,2024-01-01", "oops")], "file_name string, block long, line string").coalesce(1)
    wh = Warehouse.create(spark, "test_replay")
    handle = pipelines.extract_files_handler(wh)

    def fail(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as broken:
        broken.setattr(ingest.extracts, "bad_lines", fail)
        with pytest.raises(RuntimeError):
            handle(lines, 0)
    for _ in range(2):
        handle(lines, 0)
    tables = [("bronze", "crm_cust_info_extracts"), ("bronze", ingest.QUARANTINE_TABLE), ("audit", ingest.SUMMARY_TABLE)]
    assert [wh.read(*t).count() for t in tables] == [1, 1, 1]


def test_many_small_extract_files_share_a_batch(spark, tmp_path):
    # made-up customer files; the third has too many malformed rows
    for i in range(1, 6):
        (tmp_path / f"source_crm/cust_info_{i}.csv").parent.mkdir(exist_ok=True)
        rows = ["oops"] * 11 if i == 3 else [f"{i},CU{i},Ann,Lee,M,F,2024-01-01"]
        (tmp_path / f"source_crm/cust_info_{i}.csv").write_text("\n".join([HEADER, *rows]) + "\n")
    handle, batches = pipelines.extract_files_handler(wh := Warehouse.create(spark, "test_small_files")), []

    def counted(batch, batch_id):
        batches.append(batch_id)
        handle(batch, batch_id)

    pipelines.for_each_batch(pipelines.extract_file_stream(spark, str(tmp_path)), counted,
                             str(tmp_path / "_checkpoint")).awaitTermination()
    assert len(batches) == 1
    assert sorted(r["cst_id"] for r in wh.read("bronze", "crm_cust_info_extracts").collect()) == [1, 2, 4, 5]


def test_a_changed_layout_reads_back_exactly(spark):
    wh = Warehouse.create(spark, "test_layout")
    wh.publish("bronze", "places", spark.createDataFrame([("CS-1", "DE")], "cid string, cntry string"))
    wh.publish("bronze", "places", spark.createDataFrame([("CS-1", 7)], "cid string, floor int"))
    assert [r.asDict() for r in wh.read("bronze", "places").collect()] == [{"cid": "CS-1", "floor": 7}]


def test_overlong_text_is_refused(spark):
    wh = Warehouse.create(spark, "test_lengths")
    places = spark.createDataFrame([("C" * 51, "DE")], "cid string, cntry string")
    with pytest.raises(Exception, match="longer than 50"):
        wh.publish("bronze", "erp_loc_a101", places, schemas.ERP_LOC_A101, enforce_lengths=True)
    assert not wh.exists("bronze", "erp_loc_a101")


def test_customer_history_depends_only_on_the_loads_that_arrived(spark):
    # made-up loads: a marriage, a respelling, a late location and a record that comes twice
    d = dt.date
    customers = spark.createDataFrame([
        (d(2025, 1, 1), 1, "CS1", None, None, "S", "F", d(2024, 1, 1)),
        (d(2025, 2, 1), 1, "CS1", None, None, " s", "F", d(2024, 1, 1)),
        (d(2025, 4, 1), 1, "CS1", None, None, "M", "F", d(2024, 1, 1)),
        (d(2025, 4, 1), 1, "CS1", None, None, "S", "F", None),
        (d(2025, 4, 1), None, "CS2", None, None, "S", "F", None),
    ], "load_date date, cst_id long, cst_key string, cst_firstname string, cst_lastname string,"
       "cst_marital_status string, cst_gndr string, cst_create_date date")
    places = spark.createDataFrame([(d(2025, 3, 1), "cs-1 ", "DE"), (d(2025, 3, 1), "CS-1", "France")],
                                   "load_date date, cid string, cntry string")
    expected = [(1, "Single", "Female", None, d(2025, 1, 1), d(2025, 2, 28)),
                (1, "Single", "Female", "Germany", d(2025, 3, 1), d(2025, 3, 31)),
                (1, "Married", "Female", "Germany", d(2025, 4, 1), None)]
    kept = SalesHistory(Warehouse.create(spark, "test_history"))
    late, early = F.col("load_date") > d(2025, 3, 1), F.col("load_date") < d(2025, 3, 1)
    for part in (late, early, early):  # the last load first, then the first ones twice
        kept.apply(customers.filter(part), places)
    got = [tuple(r) for r in kept.periods.read().orderBy("start_date").collect()]
    assert got == expected


def test_lines_keep_their_numbers_when_files_are_read_in_parts(spark, tmp_path):
    texts = {"long": [f"{i}," + "x" * (i % 90) for i in range(1, 801)], "short": ["1,", "", "3,\r", ""]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000b")
    try:
        found, blocks = {}, set()

        def number(batch, batch_id):
            blocks.update(r["block"] for r in batch.select("block").distinct().collect())
            found.update({(r["file_name"], r["line_no"]): r["line"] for r in number_lines(batch).collect()})

        lines = pipelines.extract_file_stream(spark, str(tmp_path), files_per_batch=2, file_name_pattern="([^/]+)$")
        pipelines.for_each_batch(lines, number, str(tmp_path / "_checkpoint")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert len(blocks) > 5
    assert found == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}
