"""Load raw film files and infer their schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tallyloom.functions.numbers import parse_truncated
from tallyloom.operators.cleaning import drop_incomplete
from tallyloom.plans.films.cleaning import AMOUNT_COLUMNS, ROW_ID, with_integer_amounts
from tallyloom.scratch import materialize
from tallyloom.sources.delimited import split_records
from tallyloom.sources.inference import MISSING_TOKENS, apply_types, infer_types
from tallyloom.sources.releases import OutputFolder

# The fields of a film record, in file order.
FIELDS = [
    "title",
    "genre",
    "rating",
    "director",
    "company",
    "film_year",
    "released",
    "budget",
    "gross",
    "score",
    "votes",
    "runtime",
]

_IS_PARSEABLE = f"coalesce(n_fields <= {len(FIELDS)}, false)"


class ParsedFilms:
    """Raw film lines, parsed into fields once, with each column's type inferred from all of its values."""

    def __init__(self, lines: DataFrame):
        records = split_records(lines, FIELDS, MISSING_TOKENS)
        self._records = materialize(
            records.withColumn(
                "line_text", F.expr(f"if({_IS_PARSEABLE}, NULL, line_text)")
            )
        )
        self._texts = self._records.filter(_IS_PARSEABLE).selectExpr(
            f"line_id AS {ROW_ID}", *FIELDS
        )
        self.types = infer_types(self._texts, FIELDS)

    def films(self) -> DataFrame:
        """Return all parseable records, cast to the inferred types."""
        return apply_types(self._texts, self.types)

    def rejected(self) -> DataFrame:
        """Return the lines that are malformed or have too many fields, with their raw text."""
        return self._records.filter(f"NOT {_IS_PARSEABLE}").select(
            "file_name", "line_no", "line_text"
        )

    def clean_films(self) -> DataFrame:
        """Return the complete films. Amounts are parsed from raw strings, so an invalid value affects only its own row."""
        complete_films = with_integer_amounts(
            drop_incomplete(self._texts), parse_truncated
        )
        return apply_types(
            complete_films,
            {name: self.types[name] for name in FIELDS if name not in AMOUNT_COLUMNS},
        )


def load_films(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse raw lines, write the `films` and `rejected` outputs, and return a profile of each film column."""
    parsed = ParsedFilms(lines)
    with OutputFolder(lines.sparkSession, output_dir).replacing() as staging:
        outputs = staging.write_all(
            {"films": parsed.films, "rejected": parsed.rejected}
        )
    return _profile_columns(outputs["films"].select(*FIELDS))


def _profile_columns(films: DataFrame) -> DataFrame:
    stat_exprs = []
    for field in films.schema:
        sum_input_by_type = {
            StringType(): "NULL",
            LongType(): f"CAST({field.name} AS decimal(28, 0))",
        }
        stat_exprs.append(
            f"'{field.name}', '{field.dataType.simpleString()}', count(*), count_if({field.name} IS NULL), "
            f"double(sum({sum_input_by_type.get(field.dataType, field.name)}))"
        )
    output_cols = "column_name, inferred_type, n_rows, n_missing, total"
    return films.selectExpr(
        f"stack({len(stat_exprs)}, {', '.join(stat_exprs)}) AS ({output_cols})"
    )
