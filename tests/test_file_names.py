"""Unusual file names and many failed files, on files made up for the tests."""

from __future__ import annotations

import os
import re

import pytest
from logtally.streaming import ingest


def test_files_with_special_characters_land(spark, scratch):
    names = ["a b.log", "a%20b.log", "a#b.log", "plain.log"]
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    for name in names:
        with open(os.path.join(logs, name), "w") as file:
            file.write(f"line of {name}\n")
    lines = os.path.join(scratch, "lines")
    ingest.start_folder_ingest(spark, logs, lines, os.path.join(scratch, "ckpt"), available_now=True).awaitTermination()
    assert {r.line for r in ingest.read_landed_lines(spark, lines).collect()} == {f"line of {name}" for name in names}
