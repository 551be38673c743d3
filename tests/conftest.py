"""Shared fixtures for the study datasets under `TEST_DATA_DIR`."""

import os

import pytest


def study_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_study():
    return study_folder("sf0.001")


@pytest.fixture(scope="session")
def study():
    return study_folder("sf0.01")
