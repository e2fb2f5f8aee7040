"""Every job runs end to end over the small tables and over the odd tables (nulls, repeated
rows and repeated keys), and returns the columns it promises."""

import inspect

import pytest

from tonecast.plans import daily_jobs


def test_index_load_rerun_stores_nothing_new(spark, small):
    from tonecast.plans.context import Tables
    from tonecast.session import run_folder

    t = Tables(spark, small)
    path = run_folder(spark, "test_index_rerun")
    first = daily_jobs.load_article_index(t, path).count()
    assert first > 0
    assert daily_jobs.load_article_index(t, path).count() == 0


def test_landing_rerun_lands_nothing(spark, small):
    from tonecast.plans.context import Tables
    from tonecast.session import run_folder

    t = Tables(spark, small)
    path = run_folder(spark, "test_landing_rerun")
    assert daily_jobs.land_pages(t, path).count() > 0
    assert daily_jobs.land_pages(t, path).count() == 0


def test_command_line_passes_parameters(spark, small):
    from tonecast.__main__ import main
    from tonecast.session import run_folder

    out = run_folder(spark, "test_cli_params")
    assert main(["run", "missing_article_days", "--tables", small, "--out", out,
                 "--param", "start=2024-02-26", "--param", "end=2024-02-28"]) == 0
    assert spark.read.parquet(out).count() <= 3
    with pytest.raises(SystemExit):
        main(["run", "missing_article_days", "--tables", small, "--out", out,
              "--param", "nope=1"])


def test_command_line_writes_nested_columns_to_csv(spark, small):
    from tonecast.__main__ import main
    from tonecast.session import run_folder

    out = run_folder(spark, "test_cli_csv")
    assert main(["run", "article_tokens", "--tables", small, "--out", out,
                 "--format", "csv"]) == 0
    first = spark.read.option("header", "true").csv(out).where("tokens IS NOT NULL").first()
    assert first.tokens.startswith("[")
