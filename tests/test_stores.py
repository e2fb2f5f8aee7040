import datetime as dt
import uuid

from tonecast.session import run_folder
from tonecast.sources import stores


def test_create_only_store_keeps_first_write(spark):
    path = run_folder(spark, "test_keyed")
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    stored = stores.append_new_keys(first, path, "k")
    assert sorted(r.k for r in stored.collect()) == ["a", "b"]
    second = spark.createDataFrame([("a", 9), ("c", 4)], "k string, v int")
    again = stores.append_new_keys(second, path, "k")
    assert [(r.k, r.v) for r in again.collect()] == [("c", 4)]
    rerun = stores.append_new_keys(second, path, "k")
    assert rerun.count() == 0
    everything = {r.k: r.v for r in spark.read.parquet(path).collect()}
    assert everything == {"a": 1, "b": 2, "c": 4}


def test_known_keys_are_never_replaced(spark):
    path = run_folder(spark, "test_known")
    known = spark.createDataFrame([("a",)], "doc_id string")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert [r.k for r in stores.append_new_keys(rows, path, "k", known_keys=known)
            .collect()] == ["b"]


def test_replayed_batch_is_replaced_not_duplicated(spark):
    path = run_folder(spark, "test_replay")
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    stores.append_new_keys(rows, path, "k", batch_id="7")
    stores.append_new_keys(rows, path, "k", batch_id="7")
    assert spark.read.parquet(path).count() == 1


def test_overwrite_days_replaces_only_present_days(spark):
    path = run_folder(spark, "test_days")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    stores.overwrite_days(spark.createDataFrame([(d1, "x"), (d2, "y")], "date date, w string"),
                          path)
    stored = stores.overwrite_days(spark.createDataFrame([(d2, "z")], "date date, w string"),
                                   path)
    assert sorted((r.date, r.w) for r in stored.collect()) == [(d1, "x"), (d2, "z")]


def test_run_folders_are_fresh(spark):
    assert run_folder(spark, "x") != run_folder(spark, "x")
    assert uuid.UUID(run_folder(spark, "x").rsplit("/", 1)[1])


def test_daily_json_round_trip(spark):
    from tonecast import schemas
    from tonecast.sources.tables import read_daily_json

    path = run_folder(spark, "test_json_days")
    rows = spark.createDataFrame(
        [("a", "2024-03-01T10:00:00Z", dt.date(2024, 3, 1)),
         ("b", "2024-03-02T10:00:00Z", dt.date(2024, 3, 2))],
        "id string, webPublicationDate string, date date")
    stores.overwrite_days(rows, path, fmt="json")
    schema = schemas._struct(("id", schemas.StringType()),
                             ("webPublicationDate", schemas.StringType()),
                             ("date", schemas.DateType()))
    one_day = read_daily_json(spark, path, schema, days=["2024-03-02"])
    assert [r.id for r in one_day.collect()] == ["b"]
    assert read_daily_json(spark, path, schema).count() == 2


def test_scale_conf_sizes_partitions():
    from tonecast.session import scale_conf

    assert scale_conf(10)["spark.sql.shuffle.partitions"] == "8"
    assert scale_conf(100 * 1024 ** 4)["spark.sql.shuffle.partitions"] == "819200"
    assert scale_conf(1024 ** 4)["spark.sql.shuffle.partitions"] == "8192"


def test_jobs_continue_their_store(spark, small):
    from tonecast.plans import daily_jobs
    from tonecast.session import run_folder

    root = run_folder(spark, "lasting")
    for job in (daily_jobs.article_index_load, daily_jobs.land_missing_days,
                daily_jobs.daily_digest_job):
        job(spark, small, root=root).collect()
    stored = spark.read.parquet(f"{root}/article_index").count()
    assert stored > 0
    assert daily_jobs.article_index_load(spark, small, root=root).count() == 0
    assert daily_jobs.land_missing_days(spark, small, root=root).count() == 0
    assert spark.read.parquet(f"{root}/article_index").count() == stored
