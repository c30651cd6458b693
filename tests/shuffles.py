"""Measure how many rows a query shuffles."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the rows written by shuffle exchanges whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = node_name == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return count_in_subtree(execution.executedPlan())
