"""Physical plans: where shuffles and Python evaluation may appear."""

import contextlib
import io

from cytoframe.plans import refitting


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_labelling_cells_needs_no_shuffle_and_no_python(spark, sf0001):
    for job in (refitting.assign_clusters, refitting.score_points):
        plan = plan_text(job(spark, sf0001))
        assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
