"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from staywise.plans.classifiers import boosted_tree_scores
from staywise.session import build_session
from staywise.sources.schemas import MODEL_VERSIONS
from tests import made_up
from tests.helpers import to_pandas, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planted"), made_up.make_training_tables()
    )


@pytest.fixture(scope="session")
def boosted_trees(spark, planted_data, tmp_path_factory):
    """Return the holdout scores and model path for the default boosted tree model."""
    output_dir = tmp_path_factory.mktemp("boosted")
    return (
        to_pandas(boosted_tree_scores(spark, planted_data, output_dir), "row_id"),
        output_dir / "model",
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    tables = {source: [] for source in made_up.make_edge_case_tables()} | {
        MODEL_VERSIONS: made_up.make_model_versions()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
