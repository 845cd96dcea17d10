"""Figures known at past runs against the current table rebuilt per run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockflow.plans import cars, revisions
from stockflow.sources import cube
from stockflow.sources.tables import Landing
from tests.conftest import rows_of


def known(cells, labels, tid):
    """Sums per measure, area and fuel group of one month, from the current table over ``cells``."""
    cur = cube.current_cells(cells, labels, cars.car_slice() & (F.col("tid") == tid))
    cur = cur.withColumn("measure", F.when(F.col("cube") == "BST10", "stock").otherwise("new"))
    return {(r.measure, r.area, r.fuel_group): r.value
            for r in cube.fuel_group_totals(cur, labels, by=["measure", "area"]).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_equals_a_rebuild_per_run(spark, data_root, folder):
    land = Landing(spark, f"{data_root}/{folder}")
    runs = revisions.first_runs(land.run_log, "Personbil").orderBy(F.desc("aarmd")).limit(3).collect()
    got = revisions.figures_revised(land.run_log, land.cube_cells, land.cube_labels).cache()
    assert {r.aarmd for r in got.select("aarmd").distinct().collect()} <= {
        r.aarmd for r in revisions.first_runs(land.run_log, "Personbil").collect()}
    for run in runs:
        before = known(land.cube_cells.filter(F.col("loaded_at") <= F.lit(run.koersels_dato)), land.cube_labels, run.aarmd)
        now = known(land.cube_cells, land.cube_labels, run.aarmd)
        want = [(*k, before.get(k), v, None if k not in before else v - before[k]) for k, v in now.items()]
        rows = got.filter(F.col("aarmd") == run.aarmd).drop("aarmd", "koersels_dato").collect()
        assert rows_of(rows) == rows_of(want)
