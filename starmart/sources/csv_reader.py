"""A strict all-text CSV reader for the nightly extracts.

Columns bind by position and the header line is skipped, so a byte-order mark or a
renamed header does not matter.  An empty field, quoted or not, is NULL.  A record with
fewer fields than the schema is valid and padded with NULL; a record with extra fields,
an unbalanced quote, or a value wider than its staging width makes the read fail with
an error naming the file.  The checks run on the executors in the same pass that
consumes the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import EXTRACT_COLUMNS

CORRUPT = "_corrupt_record"


class ExtractError(RuntimeError):
    """A source file is missing or malformed; the message names it."""


def _raw_reader(spark: SparkSession, schema: T.StructType):
    return (spark.read.schema(T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())]))
            .option("header", True).option("enforceSchema", True)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("quote", '"').option("escape", '"').option("encoding", "UTF-8"))


def bad_record(raw: Column, n_fields: int) -> Column:
    """True for a flagged record that is not merely short: extra fields or open quote."""
    quotes = F.length(raw) - F.length(F.regexp_replace(raw, '"', ""))
    unquoted = F.regexp_replace(raw, '"([^"]|"")*"', "")
    fields = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1
    return raw.isNotNull() & (((quotes % 2) == 1) | (fields > n_fields))


# A whole record: fields that are quoted throughout, with inner quotes doubled, or hold no quote.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
RECORD = rf"^\x{{FEFF}}?{_FIELD}(?:,{_FIELD})*+$"


def badly_quoted(spark: SparkSession, path: str) -> bool:
    """Whether any record has an open quote or a quote inside an unquoted value.

    The CSV parser repairs some of these silently, so the lines are checked as they stand.
    """
    return not spark.read.text(path).filter(~F.col("value").rlike(RECORD)).isEmpty()


def read_text_csv_unchecked(spark: SparkSession, path: str, extract: str) -> tuple[DataFrame, Column]:
    """Rows of a CSV extract and a per-row problem flag (not yet enforced)."""
    if badly_quoted(spark, path):
        raise ExtractError(f"unbalanced quote in extract {extract} at {path}")
    cols = EXTRACT_COLUMNS[extract]
    schema = T.StructType([T.StructField(n, T.StringType()) for n, _ in cols])
    raw = _raw_reader(spark, schema).csv(path)
    problem = bad_record(F.col(CORRUPT), len(cols))
    for name, width in cols:
        problem = problem | (F.length(F.col(name)) > F.lit(width))
    return raw, problem


def read_text_csv(spark: SparkSession, path: str, extract: str) -> DataFrame:
    """Read and validate a CSV extract; raises :class:`ExtractError` on a bad record.

    Validation needs one pass over the file; callers that write the rows anyway should
    use :func:`observed_csv`, which counts bad records during that write.
    """
    names = [n for n, _ in EXTRACT_COLUMNS[extract]]
    try:
        raw, problem = read_text_csv_unchecked(spark, path, extract)
        bad = raw.select(problem.alias("p")).filter("p").limit(1).count()
    except ExtractError:
        raise
    except Exception as exc:  # missing file, unreadable encoding
        raise ExtractError(f"cannot read extract {extract} at {path}: {exc}") from exc
    if bad:
        raise ExtractError(f"malformed record in extract {extract} at {path}")
    return raw.select(*names)


def observed_csv(spark: SparkSession, path: str, extract: str) -> tuple[DataFrame, Observation]:
    """CSV rows plus an observation counting rows and bad records during their first use."""
    raw, problem = read_text_csv_unchecked(spark, path, extract)
    obs = Observation(f"csv_{extract}")
    names = [n for n, _ in EXTRACT_COLUMNS[extract]]
    out = raw.observe(obs, F.count(F.lit(1)).alias("rows"),
                      F.sum(problem.cast("long")).alias("bad")).select(*names)
    return out, obs
