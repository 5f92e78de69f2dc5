"""The folder of test tables, named by TEST_DATA_DIR."""

from __future__ import annotations

import os


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root
