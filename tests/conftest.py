"""Shared fixtures: one local Spark session and the input-table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers import the package by name.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from varloom.session import build_session

    s = build_session(master="local[4]", shuffle_partitions=8)
    yield s
    s.stop()


def rows(df, *order):
    """Collected rows as dicts, sorted by `order` columns (or all)."""
    out = [r.asDict(recursive=True) for r in df.collect()]
    keys = list(order) or (list(out[0].keys()) if out else [])
    return sorted(out, key=lambda d: tuple((d[k] is None, d[k] if d[k] is not None else 0) for k in keys))
