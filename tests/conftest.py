import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from starmart.session import build_session
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1 (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def feed_frame(spark, feed, rows):
    """A feed DataFrame from (business columns..., received_at, ingest_seq) tuples."""
    from starmart.sources.feeds import feed_schema, with_missing_as_null, FEED_COLUMNS
    df = spark.createDataFrame(rows, feed_schema(feed))
    return with_missing_as_null(df, FEED_COLUMNS[feed])


def counted(spark, df):
    """The table, and an accumulator of the rows of it that were computed."""
    rows = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), rows
