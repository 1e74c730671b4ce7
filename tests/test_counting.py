"""Crediting measurements to researchers, tiers and ordering."""

from pyspark.sql import functions as F

from cytoframe.functions.names import researcher_names
from cytoframe.operators.attribution import count_by_normalized_researcher, count_by_researcher
from cytoframe.operators.gate import gate_condition, scatter_gate
from tests.builders import cells, sheet

# Made-up sample sheet and cells (no real people or data).
SHEET = [("s1", "Ann; Bo"), ("s2", "Bo"), ("s3", "Cy;Di"), ("s4", "Ed")]
CELLS = [
    ("s1", 1, 1, 0, 0, 0), ("s1", 150000, 150000, 2, 0, 0), ("s1", 500, 500, 0, 2, 0),
    ("s2", 500, 500, 2, 2, 8), ("s2", 500, 500, 20, 10, 5), ("s3", 500, 500, 22, 10, 5),
    ("s9", 500, 500, 30, 13, 5), ("s1", 0, 500, 99, 99, 99), ("s4", 500, 150001, 99, 99, 99),
]


def test_name_splitting_rules(spark):
    values = ["A; B", "A;B", "A; A", "A; ", "; A", "A; ; B", "", "; ", None, "A; ; ", "; ; "]
    df = spark.createDataFrame([(v,) for v in values], "r string")
    got = [r[0] for r in df.select(researcher_names(F.col("r"))).collect()]
    assert got == [["A", "B"], ["A;B"], ["A", "A"], ["A"], ["", "A"], ["A", "", "B"], [""], [""], [""],
                   ["A"], [""]]


def test_trailing_newline_is_not_a_separator(spark):
    df = spark.createDataFrame([("A; \n",)], "r string")
    assert df.select(researcher_names(F.col("r"))).first()[0] == ["A", "\n"]


def test_gate_bounds_inclusive_and_nulls_fail(spark):
    df = spark.createDataFrame([(0, 5), (1, 5), (150000, 5), (150001, 5), (None, 5), (5, None), (5, 1)],
                               "fsc_a int, ssc_a int")
    assert [r[0] for r in df.select(gate_condition().alias("g")).collect()] == [
        False, True, True, False, None, None, True]


def test_repeated_sheet_rows_multiply(spark):
    gated = scatter_gate(cells(spark, CELLS))
    rows = dict(count_by_researcher(gated, sheet(spark, SHEET + [("s2", "Bo")])).collect())
    assert rows["Bo"] == 7


def test_normalized_names(spark):
    # Made-up names: composed and decomposed accents, case, spacing, ';' without space.
    rows = [("s1", "Zoë Ann;  zoë ann ; ; "), ("s2", "ZOË ANN;Bo"), ("s3", None)]
    gated = scatter_gate(cells(spark, [("s1", 5, 5, 1, 1, 1), ("s2", 5, 5, 1, 1, 1), ("s3", 5, 5, 1, 1, 1)]))
    got = dict(count_by_normalized_researcher(gated, sheet(spark, rows)).collect())
    assert got == {"zoë ann": 3, "bo": 1}
