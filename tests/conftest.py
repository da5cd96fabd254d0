import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from leadforge.session import configure

TABLES = ("leads", "lead_files", "fetch_attempts", "model_replies", "batch_results", "email_providers")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("leadforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="leadforge-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="leadforge-test-run-")


def split_table(src_folder, name, dst_folder, parts):
    """Write the table as ``parts`` files in stored order, so arrival order is the file order."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    out = os.path.join(dst_folder, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture
def staged(odd, scratch):
    """A source folder holding the first half of each stream table; the rest is added later."""
    src = os.path.join(scratch, "src")
    later = os.path.join(scratch, "later")
    held = []
    for name in ("leads", "model_replies", "fetch_attempts"):
        paths = split_table(odd, name, later, 4)
        dst = os.path.join(src, f"{name}.parquet")
        os.makedirs(dst, exist_ok=True)
        for p in paths[:2]:
            shutil.copy(p, dst)
        held += [(p, dst) for p in paths[2:]]

    def release():
        for p, dst in held:
            shutil.copy(p, dst)

    return src, release
