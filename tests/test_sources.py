"""Raw measurement text and model files."""

import pytest
from cytoframe.operators.kmeans import model_frame
from cytoframe.sources.models import collect_model, read_model_tsv, write_model_tsv

GOOD = "S1,500,600,1,2,3,4,5,6,7,8,9,10,11,12,13,14"


def lines(spark, texts, file_name="inst/20260101/a.csv"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no int, line string")


def test_model_tsv_round_trip_is_exact(spark, tmp_path):
    model = [(1, 3, 2 / 3, 1e-5, 12345678.9), (2, 0, float("nan"), -0.1, 1e300)]
    path = str(tmp_path / "model")
    write_model_tsv(model_frame(spark, model), path)
    back = collect_model(read_model_tsv(spark, path))
    assert back[0] == model[0]
    assert back[1][:2] == (2, 0) and str(back[1][2]) == "nan" and back[1][3:] == model[1][3:]
    with pytest.raises(Exception):
        write_model_tsv(model_frame(spark, model), path)


def test_malformed_model_line_fails(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-0.txt").write_text("1\t3\t0.5\t0.5\n2\tx\t1\t1\t1\n")
    with pytest.raises(Exception, match="malformed model line"):
        read_model_tsv(spark, str(path)).collect()
