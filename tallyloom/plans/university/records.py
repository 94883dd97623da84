"""Read the seven university tables and check their integrity."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.numbers import parse_quantity
from tallyloom.operators.joins import count_keys_by_table, union_by_name
from tallyloom.operators.summaries import count_conditions, count_rows, unpivot_counts
from tallyloom.sources.tables import read_table

TABLES = (
    "accepted",
    "alumni",
    "courses",
    "expelled",
    "faculty",
    "grades",
    "unretained",
)
EXIT_LISTS = ("alumni", "unretained", "expelled")


class Records:
    """The university tables, keyed by name. Each is loaded lazily by `load_table` on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Records":
        """Create an instance that reads each table from `<name>.parquet` in `data_dir`."""
        return cls(partial(read_table, spark, data_dir))

    def exits(self) -> DataFrame:
        """Union the three exit lists into `sid` and a `graduated` flag, keeping duplicates."""
        return union_by_name(
            self[name].selectExpr("sid", f"{name == 'alumni'} AS graduated")
            for name in EXIT_LISTS
        )


def table_counts(records: Records, terms: DataFrame | None = None) -> DataFrame:
    """Count the rows in each table. Pass precomputed `term_totals` as `terms` to avoid scanning the grades."""
    tables = {name: records[name] for name in TABLES}
    if terms is None:
        return count_rows(tables, "table_name")
    return count_rows(
        tables | {"grades": terms}, "table_name", tallies={"grades": "n_grades"}
    )


def integrity_report(records: Records) -> DataFrame:
    """Count the records that the reports would silently drop, duplicate or misclassify, per finding."""
    n_lists = " + ".join(f"int({name} > 0)" for name in EXIT_LISTS)
    exit_checks = {
        "several_exits": f"{n_lists} > 1",
        "exit_without_grades": f"{n_lists} > 0 AND grades = 0",
    }
    return union_by_name(
        [
            _count_key_violations(
                records, "student", "accepted", "sid", *EXIT_LISTS, **exit_checks
            ),
            _count_key_violations(records, "course", "courses", "course"),
            _count_key_violations(records, "instructor", "faculty", "fid"),
            count_conditions(
                records["courses"],
                {"bad_credits": parse_quantity("credits").isNull()},
                "finding",
            ),
        ]
    )


def _count_key_violations(
    records: Records,
    subject: str,
    table: str,
    key: str,
    *extra_tables: str,
    **extra_checks: str,
) -> DataFrame:
    """Count the grades whose `key` has no match in `table`, and the duplicate keys in `table`.

    `extra_checks` are additional SQL conditions on a key's row counts in those two tables and in `extra_tables`.
    """
    key_counts = count_keys_by_table(
        {name: records[name] for name in ("grades", table, *extra_tables)}, [key]
    )
    key_checks = {f"repeated_{subject}": f"{table} > 1", **extra_checks}
    violation_counts = key_counts.selectExpr(
        f"coalesce(sum(grades) FILTER (WHERE {key} IS NULL OR {table} = 0), 0) AS unknown_{subject}",
        *(
            f"count({key}) FILTER (WHERE {condition}) AS {name}"
            for name, condition in key_checks.items()
        ),
    )
    return unpivot_counts(violation_counts, "finding")
