"""Stored tables for the tests of the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
