"""A stream batch that runs again after a crash, and input that is damaged or out of the ordinary."""

from __future__ import annotations

import io
import math
import os
import shutil
import zipfile

import numpy as np

from tessera.operators.embedding import project_out


def test_a_vector_parallel_to_the_removed_component_has_no_direction(spark):
    component = np.array([[1 / math.sqrt(3)] * 3])
    rows = spark.createDataFrame([("parallel", [0.1, 0.1, 0.1]), ("other", [1.0, 0.0, 0.0])], "k string, v array<double>")
    assert [r.k for r in project_out(rows, "k", "v", component, "unit", unit=True).collect()] == ["other"]
