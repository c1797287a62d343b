"""Where the test tables lie: folders sf0.001, sf0.01 and sf0.1 below TEST_DATA_DIR."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")
