import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from curricula.session import DEFAULT_CONF

TABLES = ["university_info", "programs_info", "courses_info", "programs_courses", "site_pages",
          "summary_requests", "registrations"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("curricula-tests")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="curricula-ckpt-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="curricula-test-")


def duck(root: str):
    """A DuckDB connection with one view per stored table under ``root``."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(df, con, sql):
    """Spark rows and DuckDB rows of ``sql`` (same column names) as sorted lists."""
    cols = df.columns
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    quoted = ", ".join(f'"{c}"' for c in cols)
    want = sorted((tuple(r) for r in con.sql(f"SELECT {quoted} FROM ({sql})").fetchall()), key=_key)
    return got, want
