import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, ENTITIES
from tallyhouse.plans import cleaning, quality, warehouse
from tallyhouse.quality import sketches
from tallyhouse.quality.batches import score_batches
from tallyhouse.quality.file_check import check_file
from tallyhouse.quality.gate import compute_batch_metrics
from tallyhouse.quality.limits import QualityError
from tallyhouse.quality.subjects import Subject
from tallyhouse.quality.trimming import trim_outliers
from tallyhouse.settings import MAX_GROUP_ROWS
from tallyhouse.sinks.runs import get_latest_run_dir
from tallyhouse.sources.landing import read_records
from tests.support import (
    make_df,
    read_json_lines,
    make_landing_record,
    read_landing_table,
    get_shuffled_columns,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def staff() -> pd.DataFrame:
    """Return synthetic employees with missing ages, two salary outliers and three duplicates."""
    rng = np.random.default_rng(0)
    staff_pdf = pd.DataFrame(
        {
            "full.name": [f"Person {n}" for n in range(100)],
            "age": [np.nan] * 5 + list(rng.integers(20, 65, 95)),
            "value": list(rng.integers(30_000, 120_000, 98)) + [1_000_000, 2_000_000],
            "total_rows": ["Sales", "IT", "IT", "HR", None] * 20,
        }
    )
    return pd.concat([staff_pdf, staff_pdf.iloc[10:13]])


@pytest.mark.parametrize("suffix", ["csv", "json"])
def test_file_report_matches_pandas(spark, staff, tmp_path, suffix):
    path = tmp_path / f"staff.{suffix}"
    content_by_format = {
        "csv": staff.to_csv(index=False),
        "json": staff.to_json(orient="records"),
    }
    path.write_text(content_by_format[suffix])
    check_file(spark, str(path), str(tmp_path / "out"))
    (report,) = read_json_lines(
        get_latest_run_dir(spark, str(tmp_path / "out")) + "/reports"
    )

    assert (report["file_name"], report["total_rows"]) == (path.name, 103)
    assert report["duplicate_rows"] == staff.duplicated().sum()
    assert {
        c["column_name"]: c["cells"] for c in report["missing"]
    } == staff.isna().sum().to_dict()
    age, salary = report["numeric_summary"]
    assert (age["mean"], age["std"]) == pytest.approx(
        (staff.age.mean(), staff.age.std())
    )
    assert (salary["q1"], salary["outliers_iqr"]) == (staff.value.quantile(0.25), 2)
    assert report["categorical_summary"][1]["top_values"] == ["IT", "Sales", "HR"]
    issues = [(issue["issue"], issue["column_name"]) for issue in report["issues"]]
    assert issues == [
        ("duplicates", None),
        ("outliers", "value"),
        ("id_like", "full.name"),
    ]
    deductions = {
        "missing": 100 * staff.isna().to_numpy().mean(),
        "duplicates": 2.91,
        "outliers": 0.2,
    }
    assert report["deductions"] == pytest.approx(deductions)
    assert report["quality_score"] == round(100 - sum(deductions.values()), 1)


@pytest.mark.parametrize("body", ['a\nx\n"y\nz"\n', "a\n1\nN/A\n", "a\ntrue\nfalse\n"])
def test_file_check_handles_single_column_type(spark, tmp_path, body):
    (tmp_path / "one.csv").write_text(body)
    assert (
        check_file(spark, str(tmp_path / "one.csv"), str(tmp_path)).first().total_rows
        == 2
    )


@pytest.mark.parametrize("name", ["notes.txt", "cut.json", "cut.xlsx", "absent.csv"])
def test_file_check_reports_load_errors(spark, tmp_path, name):
    if name != "absent.csv":
        # Deliberately malformed synthetic content.
        (tmp_path / name).write_text(json.dumps([{"a": 1}])[:-2])
    assert (
        check_file(spark, str(tmp_path / name), str(tmp_path / "out"))
        .first()
        .load_error
    )


def test_quality_gate_uses_configured_thresholds(spark, odd_dir, configure):
    configure("spark.tallyhouse.quality.failOnBreach", "true")
    with pytest.raises(QualityError):
        quality.quality_gate(spark, odd_dir)
    lenient_thresholds = {
        "maxMissingPct": 100,
        "maxDuplicatePct": 100,
        "maxOutliers": 999,
        "minScore": 0,
    }
    for name, value in lenient_thresholds.items():
        configure(f"spark.tallyhouse.quality.{name}", value)
    assert set(
        collect_sorted_tuples(quality.quality_gate(spark, odd_dir), "verdict")
    ) == {("pass",)}


def test_each_batch_is_written_to_its_route(spark, sample_dir, tmp_path):
    routes = quality.quality_routing_run(spark, sample_dir, str(tmp_path))
    run_dir = get_latest_run_dir(spark, str(tmp_path))
    written_counts = (
        spark.read.parquet(f"{run_dir}/rows").groupBy("source_file", "route").count()
    )
    assert collect_sorted_tuples(written_counts) == collect_sorted_tuples(
        routes, "source_file", "route", "records"
    )
    alerted_files = sorted(
        (alert["source_file"],) for alert in read_json_lines(f"{run_dir}/alerts")
    )
    assert alerted_files and alerted_files == collect_sorted_tuples(
        routes.where("route = 'alert'"), "source_file"
    )


def test_accepted_and_rejected_rows_reconcile_with_input(spark, odd_dir, tmp_path):
    quality.load_rejects(spark, odd_dir, str(tmp_path))
    for entity in ENTITIES:
        output_df = spark.read.parquet(
            f"{get_latest_run_dir(spark, str(tmp_path))}/{entity.name}"
        )
        assert (
            output_df.where("(outcome = 'accepted') <> (reason is null)").count() == 0
        )
        input_df = read_records(spark, odd_dir, entity)
        assert collect_sorted_tuples(
            output_df, *input_df.columns
        ) == collect_sorted_tuples(input_df)


def test_unreadable_exports_are_quarantined_with_full_body(spark, odd_dir, tmp_path):
    checked_df = warehouse.export_manifest_check(spark, odd_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(
        get_latest_run_dir(spark, str(tmp_path)) + "/unreadable_files"
    )
    bodies = {
        file["file_name"]: file["body"]
        for file in read_landing_table(odd_dir, "export_files")
    }
    unreadable_files = collect_sorted_tuples(
        checked_df.where("status = 'unreadable'"), "file_name"
    )
    assert collect_sorted_tuples(quarantined_df, "file_name", "body") == [
        (n, bodies[n]) for (n,) in unreadable_files
    ]
    assert quarantined_df.select("reason").distinct().count() == 5


def test_deduplication_is_idempotent(spark, odd_dir, tmp_path):
    first_pass = cleaning.drop_duplicate_records(spark, odd_dir, str(tmp_path))
    output_dir = get_latest_run_dir(spark, str(tmp_path))
    second_pass = cleaning.drop_duplicate_records(spark, output_dir)
    assert collect_sorted_tuples(second_pass, "row_id", "copies") == [
        (n, 1) for (n,) in collect_sorted_tuples(first_pass, "row_id")
    ]
    output_df, input_df = (
        read_records(spark, folder, OPPORTUNITIES) for folder in (output_dir, odd_dir)
    )
    assert output_df.dtypes == [*input_df.dtypes, ("copies", "bigint")]
    assert set(collect_sorted_tuples(output_df.drop("copies"))) < set(
        collect_sorted_tuples(input_df)
    )


@pytest.mark.parametrize("max_group_rows", [0, 1000])
def test_iterative_trimming_removes_masked_outliers(spark, configure, max_group_rows):
    configure("spark.tallyhouse.maxGroupRows", max_group_rows)
    groups = {
        "layered": [1.0, 3.0] * 20 + [1e3, 1e6, 1e9],
        "constant": [0.1] * 30,
        "single": [7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    trimmed_df = trim_outliers(
        make_df(spark, "name string, x double", rows), "name", "x"
    )
    assert collect_sorted_tuples(
        trimmed_df, "name", "values_in", "values_kept", "rounds", "max_kept"
    ) == [
        ("constant", 30, 30, 0, 0.1),
        ("layered", 43, 40, 3, 3.0),
        ("single", 1, 1, 0, 7.0),
    ]


class TestSketches:
    ROWS = 200_000

    @pytest.fixture
    def subject(self, spark):
        df = spark.range(self.ROWS, numPartitions=8).selectExpr(
            "id * id AS square",
            "string(id) AS unique",
            """CASE WHEN id % 3 = 0 THEN '' WHEN id % 90 = 1 THEN 'frequent'
                    WHEN id % 210 = 2 THEN 'rare' WHEN id % 5 > 0 THEN string(id) END AS mixed""",
            "string(null) AS nothing",
        )
        return Subject("table", df, df.columns)

    def test_quartiles_are_within_rank_error(self, subject):
        profile = sketches.numeric([subject]).first()
        for estimate, probability in (
            (profile.q1, 0.25),
            (profile.median, 0.5),
            (profile.q3, 0.75),
        ):
            assert estimate**0.5 / self.ROWS == pytest.approx(probability, abs=0.001)

    def test_outlier_counts_are_exact_for_estimated_quartiles(self, spark, sample_dir):
        tables = {
            entity.name: read_landing_table(sample_dir, entity.landing_table)
            for entity in ENTITIES
        }
        for profile in quality.approx_numeric_profile(spark, sample_dir).collect():
            values = pd.Series(
                [row[profile.column_name] for row in tables[profile.entity]]
            ).dropna()
            iqr_margin = 1.5 * (profile.q3 - profile.q1)
            is_outlier = ~values.between(
                profile.q1 - iqr_margin, profile.q3 + iqr_margin
            )
            assert (profile.value_count, profile.outliers_iqr) == (
                len(values),
                is_outlier.sum(),
            )

    def test_distinct_estimates_are_accurate_and_unaffected_by_duplicates_or_partitioning(
        self, subject
    ):
        def estimate_distinct_counts(df):
            profile = sketches.approx_distinct_counts(
                [Subject("table", df, subject.fields)]
            )
            return dict(profile.select("column_name", "approx_unique").collect())

        exact_counts = subject.rows.agg(
            *[F.count_distinct(n).alias(n) for n in subject.texts().fields]
        )
        baseline = estimate_distinct_counts(subject.rows)
        assert baseline == pytest.approx(exact_counts.first().asDict(), rel=0.05)
        assert (
            estimate_distinct_counts(subject.rows.union(subject.rows).repartition(3))
            == baseline
        )
        assert estimate_distinct_counts(subject.rows.coalesce(1)) == baseline

    def test_finds_frequent_values_and_excludes_rare_values(self, subject):
        actual = dict(
            sketches.frequent_values(subject).select("value", "approx_count").collect()
        )
        expected = {"": self.ROWS / 3, "frequent": self.ROWS / 90}
        assert actual == pytest.approx(expected, abs=0.001 * self.ROWS)


def test_batch_metrics_do_not_shuffle_text_columns(spark):
    rows = [
        make_landing_record(n, name="Pilot", notes=f"Call {n % 3}", amount=1.0)
        for n in range(4)
    ]
    metrics = compute_batch_metrics(
        {OPPORTUNITIES: make_df(spark, OPPORTUNITIES.landing_table, rows)}
    )
    assert get_shuffled_columns(metrics) & {"name", "notes", "amount"} == {"amount"}
    assert collect_sorted_tuples(metrics, "total_rows", "duplicate_pct") == [(4, 25)]


@pytest.mark.parametrize("max_group_rows", [100, 3])
def test_rows_are_duplicates_only_if_all_fields_match(spark, configure, max_group_rows):
    configure(MAX_GROUP_ROWS.name, max_group_rows)
    rows = [
        ("one", "x", None, 0.0, [1]),
        ("one", "x", None, -0.0, [1]),
        ("one", None, "x", 0.0, [1]),
        ("one", "x", None, 0.0, [1, None]),
        ("one", "x", "", None, None),
        ("one", "", "x", None, None),
        ("two", "x", None, 0.0, [1]),
    ]
    df = spark.createDataFrame(
        rows, "file string, a string, b string, c double, d array<int>"
    )
    scores = score_batches(df, "file", list("abcd"))
    assert collect_sorted_tuples(
        scores, "file", "total_rows", "duplicate_rows", "missing.cells"
    ) == [
        ("one", 6, 1, [1, 3, 2, 2]),
        ("two", 1, 0, [0, 1, 0, 0]),
    ]
