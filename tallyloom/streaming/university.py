"""Streaming aggregation of grade point averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.plans.university.gpa import (
    units_to_credits,
    course_weights,
    gpa,
    join_course_weights,
)
from tallyloom.scratch import materialize
from tallyloom.streaming.folding import IncrementalAggregateTable


class StudentGpas:
    """Grade count, total credits and GPA per student."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "sid bigint, n_grades bigint, total_credits double, gpa double, units double, earned double"
        self._students = IncrementalAggregateTable(
            spark,
            path,
            schema,
            keys=["sid"],
            aggregates={"n_grades": "sum", "units": "sum", "earned": "sum"},
            derived={"total_credits": units_to_credits("units"), "gpa": gpa()},
        )

    def follow(self, grades: DataFrame, courses: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the table from `grades`, using a snapshot of the course catalogue."""
        weights = materialize(course_weights(courses))

        # Join per micro-batch rather than on the stream, so skewed course keys can be detected and split.
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            select_exprs = [
                "sid",
                "n_entries AS n_grades",
                "units",
                "units * points AS earned",
            ]
            self._students.fold(
                join_course_weights(batch_df, weights).selectExpr(*select_exprs),
                batch_id,
            )

        return self._students.follow(
            grades.filter("sid IS NOT NULL").select("sid", "course", "grade"),
            process_batch,
        )

    def read(self) -> DataFrame:
        """Read the GPAs as of the latest batch."""
        return self._students.table.read().drop("units", "earned")
