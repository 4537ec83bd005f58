"""Tests for the model registry: immutable versions, promotion ordering and idempotent commands."""

import pytest

from staywise.ml.calibration import Sigmoid
from staywise.ml.model import ChurnModel
from staywise.ml.preprocessing import FeatureEncoder, NumericInput
from staywise.ml.training import LinearMember
from staywise.plans import governance, governance_sql
from staywise.registry.store import ModelRegistry
from staywise.sources import files
from staywise.sources.schemas import MODEL_VERSIONS, REGISTRY_REQUESTS
from tests import made_up
from tests.helpers import (
    create_source_df,
    assert_tables_equal,
    read_output,
    run_sql,
    write_tables,
)


def make_model_with_weight(weight):
    return ChurnModel(
        FeatureEncoder([NumericInput("tenure")]),
        [LinearMember([weight], 0.0)],
        [Sigmoid(1.0, 0.0)],
    )


def get_stage_versions(registry):
    return {
        (row.model_name, row.stage): row.model_version
        for row in registry.stages().collect()
    }


def test_versions_auto_increment_and_stage_can_be_rolled_back(spark, tmp_path):
    registry = ModelRegistry(spark, tmp_path)
    assert registry.register(make_model_with_weight(1.0), "churn-risk", "9") == "9"
    assert (
        registry.register(
            make_model_with_weight(2.0), "churn-risk", stages=["production", "staging"]
        )
        == "10"
    )
    registry.promote("churn-risk", "9")

    reopened = ModelRegistry(spark, tmp_path)
    assert reopened.load().model.members == make_model_with_weight(1.0).members
    assert (
        reopened.load(stage="staging").model.members
        == make_model_with_weight(2.0).members
    )
    resolved = governance.resolve_stages(spark, tmp_path, stage="production").first()
    assert (resolved.model_version, resolved.feature_columns) == ("9", ["tenure"])


def test_register_model_rejects_duplicate_version(spark, tmp_path):
    make_model_with_weight(1.0).save(spark, tmp_path / "model")
    options = {"registry": tmp_path / "registry", "version": "v1"}
    assert (
        governance.register_model(spark, tmp_path / "model", promote=True, **options)
        .first()
        .stage
        == "production"
    )
    with pytest.raises(FileExistsError, match="already registered"):
        governance.register_model(spark, tmp_path / "model", **options)


@pytest.mark.parametrize(
    ("name", "version"), [("a/b", "1"), ("", "1"), ("model", "1\n"), ("model", "é")]
)
def test_invalid_name_or_version_is_rejected(spark, tmp_path, name, version):
    with pytest.raises(ValueError, match="Illegal"):
        ModelRegistry(spark, tmp_path).register(
            make_model_with_weight(1.0), name, version
        )


def test_promoting_or_resolving_missing_version_raises(spark, awkward_data, tmp_path):
    with pytest.raises(LookupError, match="not registered"):
        governance.promote_model(spark, tmp_path, version="1")
    with pytest.raises(LookupError, match="No version is promoted"):
        governance.resolve_stages(
            spark, awkward_data, model_name="zeros", stage="production"
        )


def test_interrupted_incremental_run_matches_single_batch(
    spark, awkward_data, tmp_path, monkeypatch
):
    def interrupt_commit(*_):
        raise KeyboardInterrupt

    def open_registry():
        return ModelRegistry(spark, tmp_path / "output" / "registry")

    early_requests = [
        row
        for row in made_up.make_registry_requests()
        if row["requested_at"] < made_up.at(2017, 3, 4)
    ]
    first_batch = {
        REGISTRY_REQUESTS: early_requests,
        MODEL_VERSIONS: made_up.make_model_versions(),
    }
    governance.register_and_promote(
        spark, write_tables(tmp_path / "data", first_batch), tmp_path / "output"
    )
    state_before = open_registry().versions().count(), get_stage_versions(
        open_registry()
    )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish_json", interrupt_commit)
        governance.register_and_promote(spark, awkward_data, tmp_path / "output")
    assert (
        open_registry().versions().count(),
        get_stage_versions(open_registry()),
    ) == state_before

    expected = run_sql(awkward_data, governance_sql.REQUEST_OUTCOMES)
    for _ in range(2):
        assert_tables_equal(
            governance.register_and_promote(
                spark, awkward_data, tmp_path / "output"
            ).toArrow(),
            expected,
        )
    registered_count = expected["status"].to_pylist().count("registered")
    assert (
        open_registry().versions().count()
        == len(made_up.make_model_versions()) + registered_count
    )

    requests_by_id = {
        row["request_id"]: row for row in made_up.make_registry_requests()
    }
    current_promotions = [
        requests_by_id[row["request_id"]] | row
        for row in expected.to_pylist()
        if row["is_current"]
    ]
    expected_stages = {
        (row["model_name"], row["stage"]): row["model_version"]
        for row in current_promotions
    }
    assert get_stage_versions(open_registry()).items() >= expected_stages.items()

    scorable = {
        (row["model_name"], row["model_version"])
        for row in made_up.make_model_versions()
    }
    unscorable = {
        key
        for key, version in get_stage_versions(open_registry()).items()
        if (key[0], version) not in scorable
    }
    reported = read_output(tmp_path / "output", "unscorable_stages")
    assert set(zip(reported.model_name, reported.stage)) == unscorable != set()


def test_late_arriving_promotion_does_not_override_newer_one(spark, tmp_path):
    def make_promotion_request(request_id, day, version):
        fields = {
            "request_kind": "promote",
            "model_name": "churn-risk",
            "model_version": version,
        }
        return {
            "request_id": request_id,
            "requested_at": made_up.at(2017, 3, day),
            **fields,
        }

    registry = ModelRegistry(spark, tmp_path)
    registry.import_versions(
        create_source_df(spark, MODEL_VERSIONS, made_up.make_model_versions())
    )
    for request in (
        make_promotion_request(1, 9, "10"),
        make_promotion_request(2, 8, "010"),
    ):
        registry.apply(create_source_df(spark, REGISTRY_REQUESTS, [request]))
    assert registry.load().version == "10"


def test_champion_alias_preserves_other_stages_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    governance.champion_alias(spark, awkward_data, tmp_path)
    snapshot = ModelRegistry(spark, tmp_path / "registry")
    assert get_stage_versions(snapshot).items() >= {
        (("churn-risk", "champion"), "10"),
        (("churn-risk", "production"), "9"),
    }
    governance.champion_alias(spark, awkward_data, tmp_path)
    assert (
        ModelRegistry(spark, tmp_path / "registry").store.commit_no
        == snapshot.store.commit_no
    )

    newer_export = write_tables(
        tmp_path / "newer",
        {MODEL_VERSIONS: [made_up.model_version("churn-risk", "12")]},
    )
    governance.champion_alias(spark, newer_export, tmp_path)
    assert (
        ModelRegistry(spark, tmp_path / "registry").load(stage="champion").version
        == "12"
    )
