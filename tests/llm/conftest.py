"""Pytest configuration for checkpointing inputs in the corpus tests."""

import pytest
