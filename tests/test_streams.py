"""Tests that streaming jobs match batch results with incremental input and failures before or after a commit."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from staywise.plans import subscribers_sql, usage_sql
from staywise.sources import files, schemas
from staywise.sources.store import TableStore
from staywise.streaming import (
    features,
    monitoring,
    monitoring_sql,
    requests,
    requests_sql,
)
from tests import made_up
from tests.helpers import assert_tables_equal, run_sql, write_parquet, write_tables

STREAMS = {
    features.stream_transaction_features: (
        schemas.PAYMENTS,
        subscribers_sql.TRANSACTION_FEATURES,
    ),
    features.stream_usage_features: (schemas.USER_LOGS, usage_sql.USAGE_FEATURES),
    requests.request_validation_stream: (
        schemas.SCORE_REQUESTS,
        requests_sql.REQUEST_VERDICTS,
    ),
    requests.score_request_stream: (
        schemas.SCORE_REQUESTS,
        requests_sql.REQUEST_PREDICTIONS,
    ),
    requests.stream_daily_risk_tiers: (
        schemas.SCORE_REQUESTS,
        requests_sql.DAILY_RISK_TIERS,
    ),
    monitoring.stream_calibration_drift: (
        schemas.MODEL_SCORES,
        monitoring_sql.MONTHLY_CALIBRATION,
    ),
    monitoring.stream_run_log: (
        schemas.RUN_RECORDS,
        monitoring_sql.CURRENT_RUN_ENTRIES,
    ),
}


def stop_before_commit(*_):
    raise OSError("stopped for the test")


def stop_after_commit(*arguments, publish=files.publish_json):
    publish(*arguments)
    raise OSError("stopped for the test")


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, job
):
    source, reference_sql = STREAMS[job]
    rows = made_up.make_edge_case_tables()[source]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_tables(data_dir, {schemas.MODEL_VERSIONS: made_up.make_model_versions()})

    write_parquet(
        data_dir / f"{source.name}.parquet" / "first.parquet", source, rows[::2]
    )
    for failing_publish in (stop_before_commit, stop_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(files, "publish_json", failing_publish)
            job(spark, data_dir, output_dir)

    write_parquet(
        data_dir / f"{source.name}.parquet" / "second.parquet", source, rows[1::2]
    )
    assert_tables_equal(
        job(spark, data_dir, output_dir).toArrow(), run_sql(data_dir, reference_sql)
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    source_dir = tmp_path / "user_logs.parquet"
    source_dir.mkdir()
    assert features.stream_usage_features(spark, source_dir, tmp_path).isEmpty()
    write_parquet(source_dir / "first.parquet", schemas.USER_LOGS, [{"msno": "a"}])
    assert (
        features.stream_usage_features(spark, source_dir, tmp_path)
        .first()
        .log_row_count
        == 1
    )


def test_stream_processes_new_file_with_old_modification_time(spark, tmp_path):
    source_dir = tmp_path / "user_logs.parquet"
    write_parquet(source_dir / "fresh.parquet", schemas.USER_LOGS, [{"msno": "a"}])
    features.stream_usage_features(spark, source_dir, tmp_path)
    write_parquet(source_dir / "restored.parquet", schemas.USER_LOGS, [{"msno": "a"}])
    os.utime(source_dir / "restored.parquet", (0, 0))
    assert (
        features.stream_usage_features(spark, source_dir, tmp_path)
        .first()
        .log_row_count
        == 2
    )


def test_stream_keeps_original_source_when_versioned_table_is_added(spark, tmp_path):
    write_parquet(
        tmp_path / "user_logs.parquet" / "first.parquet",
        schemas.USER_LOGS,
        [{"msno": "a"}],
    )
    features.stream_usage_features(spark, tmp_path, tmp_path)
    write_parquet(
        tmp_path / "user_logs_v2.parquet", schemas.USER_LOGS, [{"msno": "other"}]
    )
    write_parquet(
        tmp_path / "user_logs.parquet" / "second.parquet",
        schemas.USER_LOGS,
        [{"msno": "a"}],
    )
    usage_df = features.stream_usage_features(spark, tmp_path, tmp_path)
    assert usage_df.select("msno", "log_row_count").collect() == [("a", 2)]


def test_json_value_with_duplicate_keys_is_present_but_unparseable(spark, tmp_path):
    record = made_up.SAMPLE_RECORD
    cases = [
        ("bad_value", [record | {"tenure": "?"}]),
        ("bad_value", [record, {"tenure": "?"}]),
        ("accepted", [record | {"contract": "?", "partner": None}]),
        ("missing_features", [{"contract": "?"}]),
    ]
    json_values = ['{"a":1,"a":2}', '{"b":[{"a":1,"a":2}],"tenure":1}']
    payloads = [
        made_up.payload(*records).replace('"?"', value)
        for _, records in cases
        for value in json_values
    ]
    rows = [
        {"request_id": i, "received_at": made_up.at(2017, 3, 1), "payload": body}
        for i, body in enumerate(payloads)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            schemas.SCORE_REQUESTS: rows,
            schemas.MODEL_VERSIONS: made_up.make_model_versions(),
        },
    )
    results = sorted(requests.request_validation_stream(spark, data_dir).collect())
    assert [result.status for result in results] == [
        status for status, _ in cases for _ in json_values
    ]
    assert results[-1].missing_features == ["partner", "tenure", "total_charges"]


def test_stream_fails_on_missing_required_columns(spark, tmp_path):
    write_parquet(tmp_path / "user_logs.parquet", schemas.CHURN_LABELS, [{"msno": "a"}])
    with pytest.raises(
        ValueError, match=r"lacks required columns: \['log_date', 'num_100'"
    ):
        features.stream_usage_features(spark, tmp_path)


def test_stream_supports_csv_source(spark, tmp_path):
    source_dir = tmp_path / "user_logs.csv"
    source_dir.mkdir()
    header = "date,msno,num_25,num_50,num_75,num_985,num_100,num_uniq,total_secs"
    # Synthetic rows with one malformed value.
    for i, line in enumerate(
        ["20170301,a,1,0,0,0,0,5,junk", "20170302,a,2,0,0,0,0,6,7.5"]
    ):
        (source_dir / f"{i}.csv").write_text(f"{header}\n{line}\n")
        usage_df = features.stream_usage_features(spark, source_dir, tmp_path)
    assert usage_df.select(
        "msno", "log_days", "num_unq_sum", "total_secs_mean"
    ).collect() == [("a", 2, 11, 7.5)]


def test_rejected_requests_are_stored_with_payload_and_reason(
    spark, awkward_data, tmp_path
):
    requests.score_request_stream(spark, awkward_data, tmp_path)
    store = TableStore(spark, tmp_path / "score_request_stream")
    payloads_by_id = {
        row["request_id"]: row["payload"] for row in made_up.make_score_requests()
    }
    assert sorted(
        store.read("rejects").select("request_id", "status", "payload").collect()
    ) == sorted(
        (result["request_id"], result["status"], payloads_by_id[result["request_id"]])
        for result in run_sql(awkward_data, requests_sql.REQUEST_VERDICTS).to_pylist()
        if result["status"] != "accepted"
    )
    assert store.read("predictions").select(
        "model_name", "model_version"
    ).distinct().collect() == [("churn-risk", "9")]


def test_scoring_stream_requires_promoted_model(spark, awkward_data):
    with pytest.raises(LookupError, match="No version of 'zeros' is promoted"):
        requests.score_request_stream(spark, awkward_data, model_name="zeros")
