"""Publishing jobs: what they write reads back to the job's own result."""

from __future__ import annotations

import glob
import os

from pyspark.ml.classification import DecisionTreeClassificationModel

from lendwise.plans import extracts, models, reports, tickers


def _text(folder: str) -> list[str]:
    """Lines of a written text or CSV folder, part files in order."""
    lines: list[str] = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            lines += fh.read().split("\n")[:-1]
    return lines


def test_credit_histogram_lines_in_band_order(spark, sf001, scratch_dir):
    reports.write_credit_histogram(spark, sf001, f"{scratch_dir}/h")
    want = [r.line for r in reports.credit_histogram(spark, sf001).collect() if r.line is not None]
    assert _text(f"{scratch_dir}/h") == want
    assert want[0].startswith("((") and want[0].endswith(")")


def test_ranking_csv_keeps_its_order(spark, sf001, scratch_dir):
    reports.write_income_per_age_day_ranking(spark, sf001, f"{scratch_dir}/r")
    lines = _text(f"{scratch_dir}/r")
    header = {i for i, line in enumerate(lines) if line == "SK_ID_CURR,avg_income"}
    body = [line for i, line in enumerate(lines) if i not in header]
    want = reports.income_per_age_day_ranking(spark, sf001).collect()
    assert [int(line.split(",")[0]) for line in body] == [r.SK_ID_CURR for r in want]


def test_male_share_is_one_csv_file(spark, sf001, scratch_dir):
    reports.write_male_children_share(spark, sf001, f"{scratch_dir}/m")
    assert len(glob.glob(f"{scratch_dir}/m/part-*")) == 1
    lines = _text(f"{scratch_dir}/m")
    assert lines[0] == "CNT_CHILDREN,TYPE_RATIO"
    assert abs(sum(float(line.split(",")[1]) for line in lines[1:]) - 1.0) < 1e-9


def test_merged_ticker_files_are_sorted_distinct_lines_with_a_tab(spark, scratch_dir):
    # Made-up ticker lines, dirt included.
    for name, text in (("A.txt", "101 X\r\n102 Y\r\n101 X\r\n"), ("B.txt", "102 Y\n101 x\n\n")):
        with open(f"{scratch_dir}/{name}", "w", newline="") as fh:
            fh.write(text)
    tickers.merge_line_files(spark, [f"{scratch_dir}/A.txt", f"{scratch_dir}/B.txt"], f"{scratch_dir}/out")
    assert _text(f"{scratch_dir}/out") == ["\t", "101 X\t", "101 x\t", "102 Y\t"]


def test_extract_counts_as_key_value_lines(spark, sf001, scratch_dir):
    extracts.write_weekday_count(spark, sf001, f"{scratch_dir}/w")
    want = [f"{r.value}\t{r.n}" for r in extracts.weekday_count(spark, sf001).collect()]
    assert _text(f"{scratch_dir}/w") == want
    extracts.write_target_label_count(spark, sf001, f"{scratch_dir}/t", f"{scratch_dir}/q")
    counts = extracts.target_label_count(spark, sf001).collect()
    assert _text(f"{scratch_dir}/t") == [f"{r.label}\t{r.n}" for r in counts if r.label is not None]
    invalid = sum(r.n for r in counts if r.label is None)
    assert spark.read.parquet(f"{scratch_dir}/q").count() == invalid


def test_scoring_saves_the_model_and_the_scores(spark, sf001, scratch_dir):
    models.score_new_applications(spark, sf001, f"{scratch_dir}/model", f"{scratch_dir}/scores")
    tree = DecisionTreeClassificationModel.load(f"{scratch_dir}/model/tree")
    assert tree.numFeatures == len(models.FEATURES)
    codes = spark.read.parquet(f"{scratch_dir}/model/codes")
    assert set(r.column_name for r in codes.collect()) == set(models.TEXT_FEATURES)
    scores = spark.read.parquet(f"{scratch_dir}/scores")
    assert scores.count() == models.default_scoring_new_applications(spark, sf001).count()


def test_ticker_merge_refuses_an_existing_folder(spark, scratch_dir):
    import pytest
    with open(f"{scratch_dir}/A.txt", "w") as fh:
        fh.write("101 X\n")
    tickers.merge_line_files(spark, [f"{scratch_dir}/A.txt"], f"{scratch_dir}/out")
    with pytest.raises(Exception, match="already exists"):
        tickers.merge_line_files(spark, [f"{scratch_dir}/A.txt"], f"{scratch_dir}/out")


def test_dictionary_check_fails_on_a_missing_column(spark, scratch_dir):
    import pytest
    from lendwise.plans import quality
    # A made-up two-column table whose dictionary documents a third column.
    spark.createDataFrame([(1, 0)], "SK_ID_CURR bigint, TARGET int") \
        .write.parquet(f"{scratch_dir}/loan_applications.parquet")
    entries = [(1, "loan_applications", "SK_ID_CURR", "id", None),
               (2, "loan_applications", "TARGET", "label", None),
               (3, "loan_applications", "AMT_CREDIT", "credit", None)]
    spark.createDataFrame(entries, "entry_no int, table_name string, column_name string, "
                                   "description string, special string") \
        .write.parquet(f"{scratch_dir}/data_dictionary.parquet")
    report = {r.column_name: r.status for r in quality.dictionary_schema_check(spark, scratch_dir).collect()}
    assert report == {"SK_ID_CURR": "ok", "TARGET": "ok", "AMT_CREDIT": "missing"}
    with pytest.raises(ValueError, match="AMT_CREDIT"):
        quality.check_dictionary(spark, scratch_dir)


def test_wrong_number_of_paths_is_refused(capsys):
    import pytest
    from lendwise.cli import main
    for given in (["write_weekday_count", "only-a-folder"], ["credit_histogram", "folder", "more"], ["merge_line_files", "out"]):
        with pytest.raises(SystemExit):
            main(given)
        assert "takes:" in capsys.readouterr().err
