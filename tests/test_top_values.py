"""Tests for top-N values of high-cardinality columns."""

from tabforge.operators import profiling
from tests.compare import collect_sorted_rows
from tests.metrics import run_and_capture_stages


def test_top_values_peak_memory_does_not_scale_with_cardinality(spark):
    def measure_peak_memory(n_values):
        counts_df = spark.range(n_values, numPartitions=1).selectExpr(
            "'t' AS table_name",
            "concat(repeat('s', 200), id DIV 1000000) AS source_file",
            "'c' AS column_name",
            "string(id) AS text",
            "double(id) AS number",
            "1 + id % 2 AS n",
        )
        top_df = profiling.get_top_values(counts_df, size=2)
        actual, stages = run_and_capture_stages(
            spark,
            lambda: collect_sorted_rows(top_df, "list_name", "place", "cell_text"),
        )
        expected = [1, n_values // 2 + 1, n_values - 1, n_values - 2, 0, 1]
        assert [int(text) for *_, text in actual] == expected
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(200_000) < 1.2 * measure_peak_memory(2_000)
