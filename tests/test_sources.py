"""Reading numbers from text, quarantined rows, and bundles that another application finds."""

import json
import os
import subprocess
import sys

import pytest

from pitwall.functions.parsing import number
from pitwall.sources.catalog import load_table
from pitwall.sources.ingest import ingest_catalog

WHOLE = [("12", 12), (" 7 ", 7), ("2.0", 2), ("1e2", 100), ("-3.", -3), ("2.5", None), ("12d", None), ("abc", None), ("NaN", None),
         ("0x1F", None), ("1e400", None), ("9007199254740993", 9007199254740993), ("9223372036854775808", None), ("", None), (None, None)]


@pytest.mark.parametrize("text,expected", WHOLE)
def test_whole_numbers(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(number("t", "bigint")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [("2.5", 2.5), ("1e-3", 0.001), ("+.5", 0.5), ("12d", None), ("Infinity", None), ("1,5", None)])
def test_decimal_numbers(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(number("t")).first()[0] == expected


def test_csv_numbers_and_quarantine(spark, tmp_path):
    """Made-up results as other tools write them, with whole numbers as decimals, and with bad cells."""
    rows = ["resultId,driverId,raceId,grid,points,position", "1,10,5,2.0,18.5,1", "2,11,5,1e2,x,2", "3,12,5,abc,12d,\\N", "4,13,5,\\N,,R"]
    (tmp_path / "results.csv").write_text("\n".join(rows) + "\n")
    got = load_table(spark, str(tmp_path), "results").orderBy("resultId").collect()
    assert [(r.grid, r.points) for r in got] == [(2, 18.5), (100, None), (None, None), (None, None)]
    out = f"{tmp_path}/out"
    summary = ingest_catalog(spark, str(tmp_path), out).first()
    assert (summary.rows, summary.quarantined) == (4, 3)
    kept = {json.loads(r.raw_row)["resultId"]: (r.failed_columns, json.loads(r.raw_row)) for r in spark.read.parquet(f"{out}/quarantine/results").collect()}
    assert {k: sorted(f) for k, (f, _) in kept.items()} == {"2": ["points"], "3": ["grid", "points"], "4": ["position"]}
    assert kept["3"][1]["grid"] == "abc" and kept["3"][1]["points"] == "12d"
    typed = spark.read.parquet(f"{out}/typed/results").orderBy("resultId").collect()
    assert [(r.grid, r.points, r.position) for r in typed] == [(2, 18.5, 1), (100, None, 2), (None, None, None), (None, None, None)]


APPLICATION = """
import sys
from pitwall.plans import training
from pitwall.session import build_session
from pitwall import model_jobs
training.BOOSTED_PARAMS["maxIter"] = 3
training.FOREST_PARAMS.update(numTrees=5, maxDepth=4)
cores, store, root, out, job = sys.argv[1:]
spark = build_session(f"local[{cores}]", driver_memory="2g")
spark.conf.set("spark.pitwall.store", store)
rows = getattr(model_jobs, job)(spark, root)
rows.coalesce(1).write.mode("overwrite").json(out)
"""


def run_application(*args: str) -> list[dict]:
    """The rows of a job that runs in an application of its own."""
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", APPLICATION, *args], check=True, cwd=here, env=os.environ | {"PYTHONPATH": here}, capture_output=True)
    part, = (f for f in os.listdir(args[3]) if f.endswith(".json"))
    with open(f"{args[3]}/{part}") as f:
        return [json.loads(line) for line in f]


def test_another_application_scores_alike(tiny, tmp_path):
    """Models fitted on one core and on three are equal, and a later application finds the saved one."""
    key = lambda r: (r["raceId"], r["driverId"])
    one, three = (sorted(run_application(str(c), f"{tmp_path}/store{c}", tiny, f"{tmp_path}/fitted{c}", "model_bundle_roundtrip"), key=key) for c in (1, 3))
    assert one == three and all(r["score_saved"] == r["score_loaded"] for r in one)
    board = run_application("2", f"{tmp_path}/store1", tiny, f"{tmp_path}/board", "replay_leaderboard")
    assert {key(r): r["podium_probability"] for r in board} == {key(r): r["score_saved"] for r in one}
    assert len(os.listdir(f"{tmp_path}/store1/bundles/{os.listdir(f'{tmp_path}/store1/bundles')[0]}/versions")) == 1
