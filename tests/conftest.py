import math
import os
import tempfile

import pytest

from basketlake.session import build_session

SOURCE_TABLES = ["basket_orders", "order_products_prior", "order_products_train", "products",
                 "aisles", "departments", "catalog_pages", "click_events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketlake-test-"))
    # Seen from the library, a cluster whose machines all mount the shared folder.
    session.sparkContext.master = "spark://cluster:7077"
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd")


def duck_rows(sql: str, directory: str) -> list[tuple]:
    """Run SQL in DuckDB with each source table registered as a view of its Parquet file."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, directory: str):
    got = normalize(spark_rows(df))
    want = normalize(duck_rows(sql, directory))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
