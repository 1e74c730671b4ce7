"""The count, fit and refit jobs over CSV files made up for the tests."""

import pytest

from cytoframe.plans import clustering, refitting
from cytoframe.schema import HEADER_LINE


def _line(sample, fsc, ssc, ly6c, cd11b, sca1):
    markers = ["9.0"] * 14
    markers[3], markers[4], markers[8] = str(sca1), str(cd11b), str(ly6c)
    return ",".join([sample, str(fsc), str(ssc), *markers])


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "m").mkdir()
    near = [_line("s1", 10 + i, 20, i, 0.0, 0.0) for i in range(4)]
    far = [_line("s2", 10, 20, 100.0 + i, 100.0, 100.0) for i in range(3)]
    (tmp_path / "m" / "a.csv").write_text("\n".join([HEADER_LINE, *near, _line("s1", 0, 20, 1, 1, 1)]) + "\n")
    (tmp_path / "m" / "b.csv").write_text("\n".join([HEADER_LINE, *far]) + "\n")
    (tmp_path / "sheet.csv").write_text("s1,st,ti,sr,9,2026,,Ada; Bo\ns2,st,ti,sr,9,2026,\"x,Bo\n")
    return tmp_path


def test_fit_and_refit_files(spark, folder):
    (folder / "m" / "c.csv").write_text(f"{HEADER_LINE}\ns1,x,20\nshort\n")
    one = clustering.fit_files(spark, f"{folder}/m", k=1, output=f"{folder}/one")
    assert [tuple(r)[1:] for r in one.collect()] == [(7, pytest.approx(309 / 7), pytest.approx(300 / 7), pytest.approx(300 / 7))]
    (folder / "model.tsv").write_text("1\t4\t0.0\t0.0\t0.0\n2\t3\t100.0\t100.0\t100.0\n")
    both = refitting.refit_files(spark, f"{folder}/m", f"{folder}/model.tsv", output=f"{folder}/both")
    assert sorted(map(tuple, both.collect())) == [(1, 3, 1.0, 0.0, 0.0), (2, 2, 100.5, 100.0, 100.0)]
